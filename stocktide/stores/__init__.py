"""Incrementally updated tables. Each update is idempotent and can be resumed after an interruption."""
