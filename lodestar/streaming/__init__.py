"""Structured Streaming jobs: ingest, license report, running counts and keyed upserts."""
