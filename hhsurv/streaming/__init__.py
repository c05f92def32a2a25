"""Continuous ingest of raw survey lines with Structured Streaming."""
