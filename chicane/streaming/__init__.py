"""Structured Streaming jobs that update tables incrementally during a race weekend."""
