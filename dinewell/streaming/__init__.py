"""Structured Streaming jobs: exactly-once ingest, alerts, running counts and keyed upserts."""
