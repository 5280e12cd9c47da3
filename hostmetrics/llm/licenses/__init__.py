"""Detect the licenses declared in documents."""
