"""Structured Streaming jobs: file streams, running aggregates, de-duplication, ingestion."""
