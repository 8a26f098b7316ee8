"""Streaming jobs that update tables incrementally in micro-batches."""
