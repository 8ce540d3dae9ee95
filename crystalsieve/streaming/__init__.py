"""Structured Streaming jobs over the file listing."""
