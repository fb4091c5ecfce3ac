"""Column-level decoding and derivation functions."""
