"""Readers and writers: raw Parquet and CSV extracts, catalog publishing, JSON export."""
