"""Column expressions and reusable aggregate building blocks."""
