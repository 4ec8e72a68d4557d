"""Structured Streaming versions of the current-state jobs."""
