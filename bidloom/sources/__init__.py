"""Readers for logs, event tables and dictionaries."""
