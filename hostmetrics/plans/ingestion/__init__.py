"""Ingestion and maintenance jobs for the sample table and the metric archive."""
