"""Structured Streaming jobs that keep order-level and daily figures current as rows arrive."""
