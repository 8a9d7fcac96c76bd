"""Structured Streaming jobs over the web-request log."""
