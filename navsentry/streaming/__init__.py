"""Structured Streaming jobs over the price feed."""
