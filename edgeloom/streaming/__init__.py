"""Structured Streaming jobs that keep stored graph results up to date."""
