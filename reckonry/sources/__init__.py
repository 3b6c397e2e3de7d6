"""Readers and writers for CSV, JSON, Parquet and JDBC, and the store that jobs publish to."""
