"""Structured Streaming over the people feed as it lands.

The source is a folder that receives Parquet files of feed rows in arrival order (the
file source picks new files up by modification time). Every query keeps its progress
and state in a checkpoint folder, so a stopped query resumes where it stopped without
losing or repeating rows.

* ``run_clean_ingest`` compares each micro-batch with the rows already taken, so a copy is
  dropped however late it comes, and a first delivery is kept in whatever order and in
  however many files it lands. Each micro-batch has its own folder in the cleaned table.
* Department statistics and hourly windows read that cleaned table as their stream. A
  trigger takes all files that have arrived: a cap would move the watermark between the
  files of one arrival.
* Running results (department statistics, hourly windows, current records) are streaming
  aggregates, so Spark keeps their state. What a micro-batch changes is upserted into the result table,
  rewriting only the partitions it touches. Upserting a repeated micro-batch again changes nothing.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.config import PEOPLE, PeopleConfig
from marquee.operators.analytics import dept_stats
from marquee.operators.cleaning import clean_people
from marquee.operators.feed import RECORD_KEY, latest_records
from marquee.operators.joins import broadcast_if_small
from marquee.sources import sinks
from marquee.workspace import new_folder, path_exists

FEED_SCHEMA = ("person_id bigint, name string, gender int, known_for_department string, "
               "original_name string, popularity double, export_date date, "
               "updated_at timestamp, received_at timestamp, batch_id bigint, line_no int")

CLEANED_SCHEMA = FEED_SCHEMA + ", gender_label string, popularity_tier string"


def feed_stream(spark: SparkSession, source: str) -> DataFrame:
    """Rows of the landing folder as a stream."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(source)


def cleaned_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The cleaned table written by ``run_clean_ingest``, read back as a stream."""
    reader = spark.readStream.schema(CLEANED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/batch-*")


def cleaned_table(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that ``run_clean_ingest`` has kept so far."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], CLEANED_SCHEMA)
    return spark.read.schema(CLEANED_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def _without_taken(rows: DataFrame, batch: DataFrame, sink: str, folder: str) -> DataFrame:
    """Drop records of ``rows``, made from ``batch``, that earlier micro-batches took.

    Copies carry the original arrival time, so only taken rows from the arrival range of
    ``batch`` are read. ``folder`` is left out: it may hold part of an interrupted write.
    """
    arrived = F.col("received_at")
    # Asked of the batch as it came: asking ``rows`` would clean and deduplicate it once more.
    first, last = batch.agg(F.unix_micros(F.min(arrived)), F.unix_micros(F.max(arrived))).first()
    first, last = (F.timestamp_micros(F.lit(x).cast("long")) for x in (first, last))
    taken = (cleaned_table(rows.sparkSession, sink)
             .where(~F.col("_metadata.file_path").contains(folder.rsplit("/", 1)[-1]))
             .where(arrived.between(first, last) | arrived.isNull())
             .select(*(F.col(c).alias(f"taken_{c}") for c in RECORD_KEY)))
    same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in RECORD_KEY]
    # Few records come again, so their keys are mostly small enough to spare ``rows`` another shuffle.
    return rows.join(broadcast_if_small(taken), same, "left_anti")


def _run(query: StreamingQuery) -> None:
    query.processAllAvailable()
    query.stop()


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions (``None``: the session's
    ``spark.sql.shuffle.partitions``).

    Spark fixes the number when a query first starts and keeps it in the checkpoint,
    so the setting only matters for that first start; the session's own value is
    restored right after.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_clean_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     until_done: bool = True, config: PeopleConfig = PEOPLE) -> StreamingQuery:
    """Append each delivered record once, cleaned and labelled, to the table in ``sink``.

    A micro-batch that is repeated after a stop finds its folder complete and is skipped,
    or replaces what an interrupted write left there.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sink}/batch-{batch_id:09d}"
        if path_exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            return
        # Dealt out by key first, so that whole rows are sorted once and not on both sides of a shuffle.
        rows = clean_people(batch.repartition(*RECORD_KEY).dropDuplicates(list(RECORD_KEY)), config)
        if path_exists(batch.sparkSession, sink):
            rows = _without_taken(rows, batch, sink, folder)
        rows.write.mode("overwrite").parquet(folder)

    query = (feed_stream(spark, source).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).start())
    if until_done:
        _run(query)
    return query


def upsert(table: str, rows: DataFrame, keys: tuple[str, ...], part: str) -> None:
    """Put ``rows`` into the Parquet table at ``table`` in place of those with equal ``keys``.

    Only the partitions (by column ``part``, a function of the keys) that ``rows`` fall into are rewritten.
    """
    spark = rows.sparkSession
    if path_exists(spark, table):
        # One row per partition of the table that is touched.
        touched = F.broadcast(rows.select(part).distinct())
        stored = spark.read.schema(rows.schema).parquet(table).join(touched, part, "left_semi").select(rows.columns)
        new_keys = rows.select(*(F.col(k).alias(f"new_{k}") for k in keys))
        same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys]
        rows = stored.join(new_keys, same, "left_anti").unionByName(rows)
    sinks.write_parquet_counted(rows.hint("rebalance", part), table, partition_by=(part,), dynamic=True)


def _run_aggregate(result: DataFrame, mode: str, each_batch, checkpoint: str, until_done: bool,
                   partitions: int | None) -> StreamingQuery:
    """Start a streaming aggregate whose changed rows ``each_batch`` stores."""
    def store(batch: DataFrame, _: int) -> None:
        # Written first: the changes are used more than once, but must update the state once.
        changes = new_folder(batch.sparkSession, "changes")
        batch.write.parquet(changes)
        rows = batch.sparkSession.read.schema(batch.schema).parquet(changes)
        if not rows.isEmpty():
            each_batch(rows)

    with state_partitions(result.sparkSession, partitions):
        query = (result.writeStream.outputMode(mode).foreachBatch(store)
                 .option("checkpointLocation", checkpoint).start())
    if until_done:
        _run(query)
    return query


#: Partitions of the table of current records, by person.
BUCKETS = 16


def run_latest_person(spark: SparkSession, source: str, table: str, checkpoint: str,
                      until_done: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Keep the current record of each person in ``table``, from the raw rows."""
    latest = latest_records(feed_stream(spark, source)).withColumn("bucket", F.pmod(F.hash("person_id"), F.lit(BUCKETS)))
    return _run_aggregate(latest, "update", lambda rows: upsert(table, rows, ("person_id",), "bucket"),
                          checkpoint, until_done, partitions)


def latest_person_result(spark: SparkSession, table: str) -> DataFrame:
    empty = latest_records(spark.createDataFrame([], FEED_SCHEMA))
    return spark.read.schema(empty.schema).parquet(table).select(empty.columns) if path_exists(spark, table) else empty


def run_dept_stats(spark: SparkSession, cleaned_source: str, table: str, checkpoint: str,
                   until_done: bool = True, partitions: int | None = None) -> StreamingQuery:
    """Keep department statistics of the cleaned stream; each trigger replaces ``table``, a row per department."""
    return _run_aggregate(dept_stats(cleaned_stream(spark, cleaned_source)), "complete",
                          lambda rows: rows.coalesce(1).write.mode("overwrite").parquet(table),
                          checkpoint, until_done, partitions)


def dept_stats_result(spark: SparkSession, table: str) -> DataFrame:
    empty = dept_stats(spark.createDataFrame([], CLEANED_SCHEMA))
    return spark.read.schema(empty.schema).parquet(table) if path_exists(spark, table) else empty


def hourly_window(ts: str = "updated_at"):
    return F.window(F.col(ts), "1 hour")


def run_hourly_dept_counts(spark: SparkSession, cleaned_source: str, table: str,
                           checkpoint: str, lateness: str = "10 days",
                           until_done: bool = True,
                           partitions: int | None = None) -> StreamingQuery:
    """Hourly event-time windows per department over the cleaned stream, kept open for
    rows up to ``lateness`` behind the newest event; each trigger's updated windows are
    upserted into the result table, which is partitioned by day."""
    windows = (cleaned_stream(spark, cleaned_source).withWatermark("updated_at", lateness)
               .groupBy(hourly_window(), "known_for_department")
               .agg(F.count(F.lit(1)).alias("person_count"), F.avg("popularity").alias("avg_popularity"))
               .select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), "known_for_department",
                       "person_count", "avg_popularity", F.to_date("window.start").alias("day")))
    return _run_aggregate(windows, "update", lambda rows: upsert(table, rows, ("window_start", "known_for_department"), "day"),
                          checkpoint, until_done, partitions)


def hourly_dept_counts_result(spark: SparkSession, table: str) -> DataFrame:
    schema = ("window_start timestamp, window_end timestamp, known_for_department string, "
              "person_count bigint, avg_popularity double")
    return spark.read.schema(schema).parquet(table).select("window_start", "window_end", "known_for_department", "person_count",
                                                           "avg_popularity") if path_exists(spark, table) else spark.createDataFrame([], schema)


def run_late_drop_counts(spark: SparkSession, cleaned_source: str, sink: str,
                         checkpoint: str, lateness: str = "1 hour",
                         until_done: bool = True, partitions: int | None = None,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly department counts over the cleaned stream, emitted once per window when
    the watermark closes it; rows arriving after their window closed are dropped
    (append mode). The watermark moves between triggers, so a backlog of files needs
    ``files_per_trigger`` to be taken as if it came in step by step."""
    cleaned = cleaned_stream(spark, cleaned_source, files_per_trigger)
    counts = (cleaned.withWatermark("updated_at", lateness)
              .groupBy(hourly_window(), "known_for_department")
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "known_for_department", "rows"))
    with state_partitions(spark, partitions):
        query = (counts.writeStream.format("parquet").option("path", sink)
                 .option("checkpointLocation", checkpoint).outputMode("append").start())
    if until_done:
        _run(query)
    return query
