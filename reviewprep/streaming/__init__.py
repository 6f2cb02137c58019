"""Structured Streaming jobs over arriving review rows."""
