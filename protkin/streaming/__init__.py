"""Structured Streaming jobs that update published tables exactly once per micro-batch."""
