"""Structured Streaming jobs: image ingest, feed counts, index sync."""
