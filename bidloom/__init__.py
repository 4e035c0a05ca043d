"""Ingestion, reporting, profiling and identity resolution for mobile advertising logs, on Spark."""

__version__ = "0.1.0"
