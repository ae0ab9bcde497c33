"""Structured Streaming jobs that incrementally update their outputs as files arrive."""
