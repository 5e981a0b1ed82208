"""Structured Streaming jobs. All retain late-arriving data and are idempotent on batch replay."""
