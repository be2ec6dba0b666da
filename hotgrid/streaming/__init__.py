"""Structured Streaming jobs over the message topic (or a folder standing in for it)."""
