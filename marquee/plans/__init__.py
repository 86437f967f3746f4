"""End-to-end jobs composed from the operators: the daily people job, the ingest job,
incremental file ingest and date-partitioned maintenance of the cleaned table."""
