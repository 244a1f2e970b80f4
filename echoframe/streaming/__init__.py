"""Structured Streaming jobs: incremental file ingest, streaming bin means, streaming positions."""
