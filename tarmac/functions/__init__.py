"""Column expressions: strict parsing, clock arithmetic, tokenizing, statistics."""
