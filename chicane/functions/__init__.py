"""Column expressions for parsing loosely formatted strings in timing feeds."""
