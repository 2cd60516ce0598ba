"""Column expressions: text parsing, day handling, seeded randomness, messages."""
