"""Readers and raw-text parsers that turn inputs into typed tables."""
