"""Structured Streaming entry points: the continuous slot ingest and the
stateful coin-wallet stream."""
