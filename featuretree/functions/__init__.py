"""Column expressions for cleaning and reporting."""
