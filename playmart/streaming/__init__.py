"""Structured Streaming jobs over raw event-log files as they arrive."""
