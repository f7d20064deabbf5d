"""Structured Streaming jobs over the ticket message log."""
