"""Column expressions for JSON fields, titles, review metrics and rates."""
