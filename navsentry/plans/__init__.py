"""Stored tables, their lifecycle and the end-to-end run."""
