"""Structured Streaming jobs over the detector score feed."""
