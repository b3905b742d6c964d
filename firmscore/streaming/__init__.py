"""Streaming jobs that incrementally update stored tables as crawled files arrive."""
