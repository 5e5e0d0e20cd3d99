"""Structured Streaming jobs that keep the product's tables current as rows arrive."""
