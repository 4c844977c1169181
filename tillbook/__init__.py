"""Retail analytics on Spark: from invoice lines to a star schema, marts, streams and models."""

__version__ = "0.1.0"
