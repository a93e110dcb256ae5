"""Structured Streaming jobs over arriving case sheets."""
