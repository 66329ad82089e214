"""Structured Streaming versions of the load and roll-up jobs."""
