"""Idempotent Parquet sinks: jobs can retry writes after a failure without creating duplicates."""
