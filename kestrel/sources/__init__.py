"""Readers and writers: Parquet tables, headered CSV, raw store uploads."""
