"""Structured Streaming forms of the feed ingest and the monitors."""
