"""Structured Streaming jobs that process landed files as they arrive."""
