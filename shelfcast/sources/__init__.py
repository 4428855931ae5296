"""Readers and writers: input tables, order files, CSV exports and stored Parquet tables."""
