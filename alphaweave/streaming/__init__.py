"""Structured Streaming jobs over the raw tick feed."""
