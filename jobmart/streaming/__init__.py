"""Structured Streaming jobs: bronze ingestion, live marts and the continuous refresh."""
