"""Column expressions: text cleaning, parsing, JSON packing, hashing and lookups."""
