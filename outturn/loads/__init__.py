"""Incremental, idempotent loads into stored tables."""
