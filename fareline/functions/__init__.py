"""Column expressions: field splitting, number checks, the fare score, wire text."""
