"""Structured Streaming jobs over rating-event records."""
