"""Warehouse batch jobs: file ingestion into staging, mart refreshes and maintenance."""
