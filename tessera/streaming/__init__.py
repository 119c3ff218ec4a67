"""Structured Streaming jobs over rating and tag feeds arriving as files."""
