"""Readers and writers for CSV exports, agency feeds, Parquet tables and small state files."""
