"""Structured Streaming jobs over run files as they arrive."""
