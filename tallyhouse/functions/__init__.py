"""Column expressions for exact arithmetic and banking business rules."""
