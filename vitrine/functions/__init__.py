"""Column expressions: exact rounding, status rules, seeded draws, SQL fragments for tests."""
