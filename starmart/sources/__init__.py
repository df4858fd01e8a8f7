"""Readers and writers for CSV feeds, CSV exports and the Parquet warehouse."""
