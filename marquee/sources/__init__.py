"""Readers and writers: Parquet tables, CSV files, CSV bodies held in a column, sinks."""
