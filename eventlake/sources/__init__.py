"""Data sources and sinks: the message log, lake tables, the catalog and the search index."""
