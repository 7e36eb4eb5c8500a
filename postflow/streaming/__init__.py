"""Structured Streaming controls: start position, checkpoint resume, draining,
per-record callbacks and per-batch bulk loads."""
