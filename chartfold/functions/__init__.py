"""Column expressions: each takes columns and returns a column, with no job of its own."""
