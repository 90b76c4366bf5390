"""Structured Streaming: staging and daily sales kept current as source rows arrive."""
