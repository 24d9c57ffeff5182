"""A retail warehouse on PySpark: ingestion, star schema, product history and sales analytics."""

__version__ = "0.1.0"
