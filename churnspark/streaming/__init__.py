"""Structured Streaming jobs: incremental customer summaries, the running
reference date, and continuous ingest of raw CSV exports."""
