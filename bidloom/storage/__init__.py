"""Intermediate and persistent storage for jobs, on any file system that Spark supports."""
