"""Column expressions for parsing and interpreting action fields."""
