"""Detectors: fit on one DataFrame, score another, adding ``score`` (higher is more suspicious)."""
