"""Column expressions for timestamps, strings and row-level trip rules."""
