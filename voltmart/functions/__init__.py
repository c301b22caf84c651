"""Column expressions for text cleaning, number parsing, category mapping and exact arithmetic."""
