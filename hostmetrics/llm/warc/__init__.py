"""Web archives (WARC, ISO 28500): a Spark data source and page archiving with payload deduplication."""
