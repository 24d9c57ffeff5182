"""Jobs that apply inserts, updates and deletes to the source tables while enforcing constraints."""
