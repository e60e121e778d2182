"""Structured Streaming jobs: bronze ingest, silver refinement and gold kept
up to date on the silver stream."""
