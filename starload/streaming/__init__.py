"""Structured Streaming ingestion of the rental change feed and of daily snapshots."""
