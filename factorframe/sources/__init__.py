"""Landed data readers, the named table store and ingestion."""
