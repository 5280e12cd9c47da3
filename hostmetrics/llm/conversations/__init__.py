"""Structural repair of conversations between a user and an assistant."""
