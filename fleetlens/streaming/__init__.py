"""Structured Streaming jobs over the uplink log."""
