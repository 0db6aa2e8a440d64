"""Streaming ingestion of landed bars and a continuously refreshed book."""
