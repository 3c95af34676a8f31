"""Dimensional analytics on Spark: from messy delimited files to star schemas and metrics."""

__version__ = "0.1.0"
