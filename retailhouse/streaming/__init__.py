"""Structured Streaming jobs over a landing folder where each load arrives as files."""
