"""Structured Streaming jobs that incrementally update stored matches and clusters as records arrive."""
