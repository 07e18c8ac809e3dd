"""Structured Streaming jobs over the landing table of delivered CSV records."""
