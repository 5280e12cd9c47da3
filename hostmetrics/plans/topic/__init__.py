"""Data quality checks on the topic: contents, schema conformance, completeness and ordering."""
