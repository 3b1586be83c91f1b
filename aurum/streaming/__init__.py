"""Structured Streaming versions of the ingest, change-feed, matching and merge jobs."""
