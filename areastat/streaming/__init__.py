"""Structured Streaming upkeep of the series store."""
