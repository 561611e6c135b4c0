"""Column expressions: parsing, keys, exact money, survivorship and statistics."""
