"""Structured Streaming building blocks and stateful streaming jobs."""
