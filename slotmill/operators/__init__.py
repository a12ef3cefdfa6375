"""DataFrame operators of the ingest, rebuild and query paths."""
