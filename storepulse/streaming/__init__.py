"""Structured Streaming jobs that process input incrementally and can be stopped and resumed."""
