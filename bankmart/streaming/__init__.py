"""Structured Streaming variants of the load and alert jobs."""
