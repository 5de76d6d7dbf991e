"""User-event analytics on Spark: JSON ingestion, a data lake, per-minute counts and metrics."""

__version__ = "0.2.0"
