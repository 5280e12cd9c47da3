"""Substring deduplication: word-level with Lempel-Ziv parsing, and byte-level with suffix arrays."""
