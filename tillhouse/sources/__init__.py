"""Schemas, readers and writers for the source tables, the feeds and published tables."""
