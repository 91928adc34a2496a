"""Column expressions for dates, strings, keys and URLs."""
