"""Structured Streaming versions of the ingest and publish stages."""
