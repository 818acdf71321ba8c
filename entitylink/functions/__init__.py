"""Column expressions for text cleaning, blocking keys, similarity metrics and score arithmetic."""
