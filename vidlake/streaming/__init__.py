"""Structured Streaming jobs that update results incrementally as messages arrive."""
