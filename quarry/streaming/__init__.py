"""Structured Streaming and incremental (batch-by-batch) variants of the jobs."""
