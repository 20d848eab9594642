"""Column expressions: lenient parsing, exact arithmetic, dates and keys."""
