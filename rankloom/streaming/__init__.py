"""Incremental jobs fed by Structured Streaming micro-batches."""
