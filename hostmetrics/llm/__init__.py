"""Prepare text corpora for language-model training: extraction, archiving, filtering, deduplication and mixing."""
