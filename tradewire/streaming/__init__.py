"""Structured Streaming jobs built from the same batch operators."""
