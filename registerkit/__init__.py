"""Maintain a clean, queryable, versioned address and building register on Spark."""

__version__ = "0.1.0"
