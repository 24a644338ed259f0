"""Structured Streaming jobs that incrementally update stored tables as revisions and exports arrive."""
