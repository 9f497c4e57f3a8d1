"""Continuous jobs over arriving event files (Structured Streaming)."""
