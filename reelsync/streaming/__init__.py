"""Structured Streaming jobs over the change feed and the write log."""
