"""Structured Streaming ingest and keyed, idempotent table upserts."""
