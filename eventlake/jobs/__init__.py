"""Batch jobs that load, repair and monitor the lake."""
