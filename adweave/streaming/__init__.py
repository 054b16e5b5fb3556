"""Structured Streaming jobs, and queries that replay stored feeds through them."""
