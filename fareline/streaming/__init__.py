"""Structured Streaming jobs, sources, idempotent sinks and the stateful join."""
