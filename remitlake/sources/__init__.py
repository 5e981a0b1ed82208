"""Readers and writers for landing files, messages, Parquet tables and SQL databases."""
