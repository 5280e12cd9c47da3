"""Frequent phrase counting and collocation mining for a text corpus."""
