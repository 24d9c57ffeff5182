"""Data quality checks for the source tables and feeds: schema constraints and sales audits."""
