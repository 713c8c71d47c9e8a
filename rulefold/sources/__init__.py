"""Readers and writers: Parquet tables, CSV, text lines with per-file line numbers, delimited and
fixed-width files, CSV sinks, single-file merges and file-system helpers."""
