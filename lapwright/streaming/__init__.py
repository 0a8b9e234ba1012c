"""Structured Streaming jobs that incrementally update tables as responses, documents and laps arrive."""
