"""Structured Streaming jobs: file-stream ingest and continuously updated weekly KPIs."""
