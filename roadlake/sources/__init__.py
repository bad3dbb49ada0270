"""Readers and writers for delimited text, raw lines, archives and Parquet tables."""
