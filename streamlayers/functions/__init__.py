"""Column expressions for dates, JSON strings and names."""
