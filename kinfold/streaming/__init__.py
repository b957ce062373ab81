"""Ingestion, matching and publishing as restartable Structured Streaming queries."""
