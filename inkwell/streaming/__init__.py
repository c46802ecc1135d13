"""Structured Streaming jobs: folder ingest, log shipping and topic enrichment."""
