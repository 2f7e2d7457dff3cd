"""Continuous ingestion of landed replies with Structured Streaming."""
