"""Structured Streaming applications over the message log."""
