"""Column expressions for measures, date and time arithmetic, and strings."""
