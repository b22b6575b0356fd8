"""Structured Streaming forms: replayed sources, idempotent sinks, upserts and state."""
