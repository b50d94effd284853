"""Structured Streaming jobs: ingestion, live metrics and continuously maintained tables."""
