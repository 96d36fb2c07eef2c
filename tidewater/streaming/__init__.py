"""Structured Streaming jobs over landed responses and written summaries."""
