"""Structured Streaming versions of the load and data mart jobs."""
