"""Structured Streaming jobs: the hit log and the alert feed as they land."""
