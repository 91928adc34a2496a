"""Structured Streaming jobs whose results do not depend on batching or arrival order."""
