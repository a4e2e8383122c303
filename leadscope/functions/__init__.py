"""Column expressions: code normalisation, business rules and lookups."""
