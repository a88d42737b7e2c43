"""Structured Streaming jobs over lap times and pit stops arriving as files."""
