"""Structured Streaming jobs that incrementally update tables as frames and files arrive."""
