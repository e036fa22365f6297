"""Column expressions, and the array helpers that tasks use."""
