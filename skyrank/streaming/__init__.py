"""Structured Streaming jobs: table replay, windowed rankings, file ingest, running top-N."""
