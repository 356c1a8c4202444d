"""Structured Streaming jobs that update stored tables as input files arrive."""
