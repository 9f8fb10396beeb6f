"""Structured Streaming jobs over the live tick topic."""
