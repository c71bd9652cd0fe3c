"""Structured Streaming jobs that update tables incrementally and serve requests as they arrive."""
