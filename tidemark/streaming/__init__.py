"""Structured Streaming jobs: landing ingestion and keyed tables kept current per micro-batch."""
