"""Structured Streaming jobs that keep Silver current as records and pages arrive."""
