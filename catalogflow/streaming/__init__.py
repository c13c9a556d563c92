"""Structured Streaming jobs that incrementally update their output as files arrive."""
