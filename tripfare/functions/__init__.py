"""Column expressions: trip duration and time parts, truncation, key hashes, fit grades."""
