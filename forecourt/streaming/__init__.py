"""Structured Streaming jobs over raw table files as they land."""
