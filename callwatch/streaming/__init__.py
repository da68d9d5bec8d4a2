"""Structured Streaming: starting queries, idempotent sinks, final tables
of update-mode output, and progress recording."""
