"""Structured Streaming versions of the chain jobs."""
