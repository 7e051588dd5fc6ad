"""Structured Streaming jobs over the invoice message log."""
