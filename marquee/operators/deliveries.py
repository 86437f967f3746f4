"""Repeated deliveries of the same export file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small, materialize
from marquee.sources import tables


def duplicate_file_deliveries(files: DataFrame) -> DataFrame:
    """Later deliveries of a file with the same name and the same bytes as an earlier one.

    Deliveries are grouped by name and a SHA-256 digest of the body, so only small
    metadata rows are shuffled; bodies are then compared byte for byte, and only for
    the candidate pairs. Each later delivery points at the first one (smallest
    ``received_at``, then ``file_id``), with the delay in whole seconds.
    """
    meta = files.select("file_id", "file_name", "received_at",
                        F.sha2(F.col("body"), 256).alias("_digest"),
                        F.length("body").alias("_len"))
    group = Window.partitionBy("file_name", "_digest", "_len")
    first = F.min_by(F.struct("file_id", "received_at"),
                     F.struct("received_at", "file_id")).over(group)
    candidates = materialize(
        meta.withColumn("_first", first)
        .where(F.col("file_id") != F.col("_first.file_id"))
        .select("file_id", F.col("_first.file_id").alias("first_file_id"), "file_name",
                "received_at", F.col("_first.received_at").alias("_first_received")))
    # Only texts of candidate pairs are joined: the ids are few next to all deliveries
    # and are broadcast after a size check, so other files' texts stay where they are.
    ids = (candidates.select(F.col("file_id").alias("_id"))
           .union(candidates.select(F.col("first_file_id").alias("_id"))).distinct())
    texts = (files.join(broadcast_if_small(ids), F.col("file_id") == F.col("_id"), "left_semi")
             .select("file_id", "body"))
    later = texts.select(F.col("file_id").alias("_l"), F.col("body").alias("_lb"))
    earlier = texts.select(F.col("file_id").alias("_e"), F.col("body").alias("_eb"))
    same = (candidates.join(later, F.col("file_id") == F.col("_l"))
            .join(earlier, F.col("first_file_id") == F.col("_e"))
            .where(F.col("_lb") == F.col("_eb")))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("_first_received"))
                    / F.lit(1_000_000)).cast("bigint")
    return same.select("file_id", "first_file_id", "file_name", delay.alias("delay_seconds"))


def run_duplicate_file_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_file_deliveries(tables.export_files(spark, root))


DUPLICATE_FILE_DELIVERIES_SQL = """
WITH f AS (
  SELECT file_id, file_name, received_at, body,
         FIRST(file_id) OVER w AS first_file_id, FIRST(received_at) OVER w AS first_received
  FROM export_files
  WINDOW w AS (PARTITION BY file_name, body ORDER BY received_at, file_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT file_id, first_file_id, file_name,
       CAST(FLOOR((epoch_us(received_at) - epoch_us(first_received)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM f WHERE file_id <> first_file_id
"""
