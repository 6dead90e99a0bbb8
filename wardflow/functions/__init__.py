"""Column expressions for timestamps, keys, message parsing and data quality rules."""
