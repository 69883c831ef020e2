"""Structured Streaming jobs over arriving extracts."""
