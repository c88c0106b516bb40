"""Structured Streaming jobs over arriving feed files and the growing fetch log."""
