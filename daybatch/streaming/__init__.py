"""Structured Streaming jobs: continuous ingest, enrichment, quarantine and counts."""
