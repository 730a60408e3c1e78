"""Readers of the raw inputs and of relational sources."""
