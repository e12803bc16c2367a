"""Column expressions for row-level transformations that depend only on the current row."""
