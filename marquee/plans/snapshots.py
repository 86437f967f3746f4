"""Current-record table of every person, kept by merging the feed in arrival order.

The table is stored as Parquet versions under a state folder. Each merge reads the
newest version, upserts a slice of the feed (rows that arrived in one arrival
window), and writes the next version; writing and reading back also cuts the lineage,
so a long run never rebuilds earlier merges after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marquee.operators.feed import SNAPSHOT_COLUMNS, upsert_latest
from marquee.sources import tables
from marquee.workspace import new_folder, path_exists

SNAPSHOT_SCHEMA = ("person_id bigint, name string, gender int, known_for_department string, "
                   "original_name string, popularity double, updated_at timestamp, "
                   "received_at timestamp, batch_id bigint, line_no int")


def arrival_slice(days: int) -> F.Column:
    """Index of the ``days``-long arrival window a row belongs to."""
    return F.floor(F.unix_seconds(F.col("received_at")) / (days * 86_400)).cast("bigint")


def in_arrival_window(index: int, days: int, last: int | None = None) -> F.Column:
    """Rows of arrival window ``index``, or of all up to ``last``, as a range on ``received_at``.

    A plain range predicate reaches the Parquet reader, which skips row groups whose
    arrival times lie outside it (the feed is stored roughly in arrival order).
    """
    start, end = index * days * 86_400, ((index if last is None else last) + 1) * days * 86_400
    return ((F.col("received_at") >= F.timestamp_seconds(F.lit(start)))
            & (F.col("received_at") < F.timestamp_seconds(F.lit(end))))


def merged_rows(ledger: list[Row]) -> dict[int, int]:
    """Rows of each arrival window when it was last merged."""
    done: dict[int, int] = {}
    for entry in ledger:
        done[entry.slice] = max(entry.rows, done.get(entry.slice, 0))
    return done


def pending_windows(feed: DataFrame, days: int, done: dict[int, int]) -> list[tuple[int, int]]:
    """Arrival windows, in order, with more rows than were merged, and their rows now."""
    # One row per arrival window: a few hundred per year whatever the data size.
    counts = feed.groupBy(arrival_slice(days).alias("slice")).agg(F.count("*").alias("rows")).collect()
    return sorted((r.slice, r.rows) for r in counts if r.rows > done.get(r.slice, 0))


def merge_in_arrival_order(spark: SparkSession, feed: DataFrame, state: str,
                           slice_days: int = 30, stop_after: int | None = None) -> DataFrame:
    """Upsert the feed into the current table one arrival window at a time.

    The state's ledger holds how many rows of each window were merged. A window with as
    many rows as then is skipped, so a stopped run resumes where it left off and a rerun
    changes nothing; one that has received more since is merged again, which leaves
    records merged before as they are. ``stop_after`` merges
    at most that many windows (to stop a run part-way). Returns the current table.
    """
    ledger_path = f"{state}/ledger"
    done = {}
    current_version = None
    if path_exists(spark, ledger_path):
        ledger = spark.read.parquet(ledger_path).collect()
        done = merged_rows(ledger)
        if ledger:
            current_version = max(r.version for r in ledger)
    pending = pending_windows(feed, slice_days, done)
    if stop_after is not None:
        pending = pending[:stop_after]
    for s, rows in pending:
        if current_version is None:
            current = spark.createDataFrame([], SNAPSHOT_SCHEMA)
        else:
            current = spark.read.parquet(f"{state}/v{current_version:06d}")
        version = 1 if current_version is None else current_version + 1
        merged = upsert_latest(current, feed.where(in_arrival_window(s, slice_days)))
        merged.write.mode("overwrite").parquet(f"{state}/v{version:06d}")
        spark.createDataFrame([(s, rows, version)], "slice bigint, rows bigint, version int") \
             .write.mode("append").parquet(ledger_path)
        current_version = version
    if current_version is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)
    return spark.read.parquet(f"{state}/v{current_version:06d}").select(*SNAPSHOT_COLUMNS)


def run_latest_person_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return merge_in_arrival_order(spark, tables.person_updates(spark, root),
                                  new_folder(spark, "person-snapshot"))
