"""Batch and streaming analytics for a city's taxi platform, on Apache Spark."""

__version__ = "0.1.0"
