"""Column expressions for money, dates and row-level rules."""
