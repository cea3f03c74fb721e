"""Structured Streaming services built from the same operators as the batch jobs."""
