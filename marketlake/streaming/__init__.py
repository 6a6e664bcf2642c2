"""Structured Streaming: message ingestion into bronze and incremental silver metrics."""
