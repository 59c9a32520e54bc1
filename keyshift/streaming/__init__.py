"""Structured Streaming jobs over arriving feed and fact files."""
