"""Read-only queries that answer business questions."""
