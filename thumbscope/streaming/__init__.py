"""Structured Streaming jobs that update tables incrementally as pages and deliveries arrive."""
