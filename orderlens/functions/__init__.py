"""Column expressions for money, dates and deterministic random values."""
