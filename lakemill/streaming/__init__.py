"""Incremental ingestion, replay-safe sinks and stateful stream operators."""
