"""Structured Streaming sinks, query groups and the streaming jobs."""
