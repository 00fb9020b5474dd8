"""Structured Streaming jobs over live commit feeds and request logs."""
