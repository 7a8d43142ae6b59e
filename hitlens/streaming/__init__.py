"""Structured Streaming ingestion of staged hit files into the request store."""
