"""Structured Streaming jobs over review deliveries as they land."""
