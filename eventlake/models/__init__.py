"""Models fitted to raw event data."""
