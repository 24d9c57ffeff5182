"""Structured Streaming jobs that incrementally update tables from the incoming feeds."""
