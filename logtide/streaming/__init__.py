"""Structured Streaming: sources, idempotent sinks and the continuous jobs."""
