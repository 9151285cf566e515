"""Structured Streaming jobs that update a store with exactly-once semantics."""
