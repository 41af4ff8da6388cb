"""Structured Streaming jobs that incrementally update tables as actions arrive."""
