"""Structured Streaming jobs over the billing rate history."""
