"""Structured Streaming over the file queue: ingest, refresh and windowed counts."""
