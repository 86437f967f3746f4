"""Incremental maintenance of cleaned tables as deliveries arrive.

Both jobs keep a ledger (a small Parquet table) of what they have processed and work
in arrival windows: each window is one Spark job over all of its deliveries, its
outputs are written with dynamic partition overwrite (so repeating a window rewrites
the same partitions instead of adding rows), and the ledger entry is appended only
after the data is committed. A stopped run therefore resumes where it stopped, and a
repeated run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.operators import quality
from marquee.operators.cleaning import clean_people
from marquee.operators.feed import RECORD_KEY
from marquee.operators.joins import broadcast_if_small
from marquee.plans.snapshots import arrival_slice, in_arrival_window, merged_rows, pending_windows
from marquee.sources import csv_text, sinks, tables
from marquee.workspace import new_folder, path_exists

CLEANED_COLUMNS = ("person_id", "name", "gender", "known_for_department", "original_name",
                   "popularity", "export_date", "updated_at", "received_at", "batch_id",
                   "line_no", "gender_label", "popularity_tier")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _pending_slices(frame: DataFrame, days: int, done: set[int]) -> list[int]:
    # One value per arrival window: a few hundred per year whatever the data size.
    windows = frame.select(arrival_slice(days).alias("_slice")).distinct()
    return sorted(r._slice for r in windows.collect() if r._slice not in done)


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    return _read_or_none(spark, path)


# ---- cleaned table partitioned by export date -----------------------------------------

def overwrite_touched_dates(spark: SparkSession, table: str, arrivals: DataFrame,
                            config: PeopleConfig = PEOPLE) -> None:
    """Merge newly arrived raw rows into the cleaned table, rewriting only their dates.

    The touched dates' current rows (read through partition pruning) and the new rows
    are unioned, each ``(batch_id, line_no)`` kept once, and the result replaces exactly
    those date partitions (dynamic partition overwrite: the old files are swapped out
    only when the job commits). Rows are rebalanced on the date, so a large date is
    split over several tasks and files.
    """
    fresh = clean_people(arrivals, config).select(*CLEANED_COLUMNS)
    current = _read_or_none(spark, table)
    if current is not None:
        # Dates touched by one arrival window: bounded by the window length plus the
        # feed's lateness, so broadcasting them is safe.
        touched = arrivals.select("export_date").distinct()
        kept = current.join(F.broadcast(touched), "export_date", "left_semi") \
                      .select(*CLEANED_COLUMNS)
        fresh = kept.unionByName(fresh)
    merged = fresh.dropDuplicates(list(RECORD_KEY)).hint("rebalance", "export_date")
    sinks.write_parquet_counted(merged, table, partition_by=("export_date",), dynamic=True)


def cleaned_by_date_overwrite(spark: SparkSession, feed: DataFrame, state: str,
                              window_days: int = 30, stop_after: int | None = None,
                              config: PeopleConfig = PEOPLE) -> DataFrame:
    """Keep ``state/table`` (cleaned rows partitioned by export date) up to date with the
    feed, one arrival window at a time, in arrival order. A window that has received rows
    since it was merged is merged again. Returns the table."""
    table, ledger_path = f"{state}/table", f"{state}/ledger"
    ledger = _ledger(spark, ledger_path)
    done = merged_rows(ledger.collect()) if ledger is not None else {}
    pending = pending_windows(feed, window_days, done)
    if stop_after is not None:
        pending = pending[:stop_after]
    for s, rows in pending:
        overwrite_touched_dates(spark, table, feed.where(in_arrival_window(s, window_days)),
                                config)
        spark.createDataFrame([(s, rows)], "slice bigint, rows bigint").write.mode("append").parquet(ledger_path)
    out = _read_or_none(spark, table)
    if out is None:
        return clean_people(feed.limit(0), config).select(*CLEANED_COLUMNS)
    return out.select(*CLEANED_COLUMNS)


# ---- export files ingested exactly once -----------------------------------------------

INGESTED_COLUMNS = ("file_id", "record_no", "name", "gender", "known_for_department",
                    "original_name", "popularity", "gender_label", "popularity_tier")


#: Steps in which a backlog is taken. Each reads and parses its deliveries in one go, so a long
#: backlog costs as many passes as a short one; a stopped run repeats one step at most.
BACKLOG_STEPS = 8


def backlog_steps(windows: list[int]) -> list[tuple[int, int]]:
    """First and last arrival window of each step: runs of ``windows``, in order and of like length."""
    size = max(1, -(-len(windows) // BACKLOG_STEPS))
    return [(part[0], part[-1]) for part in (windows[i:i + size] for i in range(0, len(windows), size))]


def file_verdicts(files: DataFrame, config: PeopleConfig = PEOPLE, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Accept a file only with more than ``min_rows`` records and all required columns."""
    outline = csv_text.file_outline(files, keep=keep)
    missing = quality.missing_columns(F.col("header"), config.required_columns)
    reason = (F.when(F.col("data_records") <= config.min_rows,
                     F.format_string("row_gate: %d records, need more than %d",
                                     F.col("data_records"), F.lit(config.min_rows)))
               .when(missing != "", F.concat(F.lit("missing_columns: "), missing)))
    return outline.select(*keep, F.when(reason.isNull(), "accepted").otherwise("rejected")
                          .alias("status"), reason.alias("reason"))


def incremental_file_ingest(spark: SparkSession, files: DataFrame, state: str,
                            window_days: int = 1, stop_after: int | None = None,
                            config: PeopleConfig = PEOPLE) -> DataFrame:
    """Ingest export files not yet in the ledger, in arrival order, exactly once each.

    A re-sent file (new ``file_id``) is a new delivery and is ingested again. Cleaned
    records are appended to ``state/cleaned`` partitioned by ``file_id``; every file's
    verdict (accepted, or rejected with the reason) goes to ``state/ledger``. Arrival windows
    that wait together are taken in at most ``BACKLOG_STEPS`` steps. ``stop_after`` takes at most
    that many windows (to stop a run part-way). Returns the cleaned table.
    """
    cleaned_path, ledger_path = f"{state}/cleaned", f"{state}/ledger"
    ledger = _ledger(spark, ledger_path)
    # Which deliveries are new is decided on ids and arrival times only.
    meta = files.select("file_id", "received_at")
    if ledger is not None:
        meta = meta.join(ledger.select("file_id"), "file_id", "left_anti")
    pending = _pending_slices(meta, window_days, set())
    if stop_after is not None:
        pending = pending[:stop_after]
    admit = quality.passes_gates(config.min_rows, config.required_columns)
    for first, last in backlog_steps(pending):
        arrived = in_arrival_window(first, window_days, last)
        fresh_ids = meta.where(arrived).select("file_id")
        # Texts are dealt out by file, as one part of the delivered table may hold most of them.
        wave = (files.where(arrived).join(broadcast_if_small(fresh_ids), "file_id", "left_semi")
                .withColumn("window", arrival_slice(window_days)).repartition("file_id"))
        staged = f"{state}/verdicts-{first}"
        sinks.write_parquet_counted(file_verdicts(wave, config, keep=("file_id", "window")), staged)
        verdicts = spark.read.parquet(staged)
        if verdicts.where(F.col("status") == "accepted").limit(1).count() > 0:
            rows = csv_text.parse_people_texts(wave, config.required_columns, admit=admit)
            sinks.write_parquet_counted(clean_people(rows, config).select(*INGESTED_COLUMNS),
                                        cleaned_path, partition_by=("file_id",), dynamic=True)
        verdicts.write.mode("append").parquet(ledger_path)
    empty = clean_people(csv_text.parse_people_texts(files.limit(0), config.required_columns), config).select(
        *INGESTED_COLUMNS)
    if not path_exists(spark, cleaned_path):
        return empty
    return spark.read.schema(empty.schema).parquet(cleaned_path).select(*INGESTED_COLUMNS)


def rejected_files(spark: SparkSession, state: str) -> DataFrame:
    """Files the ingest skipped, with the reason."""
    ledger = _ledger(spark, f"{state}/ledger")
    if ledger is None:
        return spark.createDataFrame([], "file_id bigint, reason string")
    return ledger.where(F.col("status") == "rejected").select("file_id", "reason")


def run_cleaned_by_date_overwrite(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_by_date_overwrite(spark, tables.person_updates(spark, root),
                                     new_folder(spark, "cleaned-by-date"))


def run_incremental_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    return incremental_file_ingest(spark, tables.export_files(spark, root),
                                   new_folder(spark, "file-ingest"))


CLEANED_BY_DATE_OVERWRITE_SQL = """
SELECT *,
       CASE gender WHEN 1 THEN 'Female' WHEN 2 THEN 'Male' WHEN 3 THEN 'Other'
            ELSE 'Unknown' END AS gender_label,
       CASE WHEN popularity >= 40 THEN 'A-list' WHEN popularity >= 20 THEN 'B-list'
            WHEN popularity >= 10 THEN 'C-list' ELSE 'Unknown' END AS popularity_tier
FROM (
  SELECT * REPLACE (NULLIF(known_for_department, '') AS known_for_department)
  FROM person_updates
  QUALIFY ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY batch_id) = 1
)
WHERE name IS NOT NULL AND known_for_department IS NOT NULL
"""
