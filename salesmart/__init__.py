"""Spark jobs that turn marketplace order data into a data lake, a star schema and reports."""

__version__ = "0.1.0"
