"""Structured Streaming and incremental jobs over arriving export lines and requests."""
