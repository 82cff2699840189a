"""Structured Streaming jobs, replay-safe per-batch outputs and polling ingest."""
