"""Structured Streaming versions of the incremental flow jobs."""
