"""Daily summaries of who was updated, to count different people over any period.

A summary is a sketch of a few kilobytes. Sketches of several dates merge into one that counts a
person active on more than one of them once, so the feed isn't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources import sinks, tables
from marquee.workspace import new_folder, path_exists

#: Sketches of 2**14 registers are off by 0.8% in the standard deviation.
PRECISION = 14
SCHEMA = "export_date date, people binary"


def update_daily_summaries(arrived: DataFrame, table: str) -> None:
    """Add newly arrived feed rows to the summaries of their export dates; others stay as they are."""
    spark = arrived.sparkSession
    new = arrived.groupBy("export_date").agg(F.hll_sketch_agg("person_id", PRECISION).alias("people"))
    if path_exists(spark, table):
        dates = F.broadcast(arrived.select("export_date").distinct())  # calendar dates
        stored = spark.read.schema(SCHEMA).parquet(table).join(dates, "export_date", "left_semi").select("export_date", "people")
        new = stored.unionByName(new).groupBy("export_date").agg(F.hll_union_agg("people").alias("people"))
    sinks.write_parquet_counted(new.repartition("export_date"), table, partition_by=("export_date",), dynamic=True)


def distinct_people_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated number of different people between any two dates that have a summary, both included.

    Returns ``from_date, to_date, people``. For each first date the summaries are merged once, date by date.
    """
    dates = [r.export_date for r in summaries.select("export_date").distinct().collect()]  # a few hundred a year
    starts = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda date: date <= F.col("export_date"))
    reached = summaries.select(F.explode(starts).alias("from_date"), "export_date", "people")
    so_far = Window.partitionBy("from_date").orderBy("export_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return reached.select("from_date", F.col("export_date").alias("to_date"),
                          F.hll_sketch_estimate(F.hll_union_agg("people").over(so_far)).alias("people"))


def run_distinct_people_any_period(spark: SparkSession, root: str) -> DataFrame:
    table = new_folder(spark, "daily-summaries")
    update_daily_summaries(tables.person_updates(spark, root), table)
    return distinct_people_any_period(spark.read.schema(SCHEMA).parquet(table))
