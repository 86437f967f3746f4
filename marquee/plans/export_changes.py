"""Change records between the daily full exports: who is new, gone or has another score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.functions.labels import valid_score
from marquee.operators.cleaning import clean_people
from marquee.operators.joins import broadcast_if_small, materialize
from marquee.operators.quality import missing_columns
from marquee.sources import csv_text, tables


def valid_exports(files: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """The last delivered file of each export date that passes both gates, with the date of
    the next such export: ``file_id, export_date, next_date``. One row per calendar date."""
    outline = csv_text.file_outline(files, keep=("file_id", "export_date", "received_at"))
    good = outline.where((F.col("data_records") > config.min_rows)
                         & (missing_columns(F.col("header"), config.required_columns) == ""))
    last = good.groupBy("export_date").agg(F.max(F.struct("received_at", "file_id")).alias("_last"))
    return last.select(F.col("_last.file_id").alias("file_id"), "export_date",
                       F.lead("export_date").over(Window.orderBy("export_date")).alias("next_date"))


def export_changes(files: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Differences of each export from the one before, the first from an empty one.

    A person is a pair of name and original name ('' when NULL) with the highest valid
    score of their records. Every export's people count for its own date as new values and
    for the next export's date as old ones, so one aggregate compares all exports and no
    person's history is ever gathered.
    """
    exports = materialize(valid_exports(files, config))
    texts = files.select("file_id", "body").join(broadcast_if_small(exports), "file_id")
    rows = clean_people(csv_text.parse_people_texts(texts, config.required_columns,
                                                    keep=("export_date", "next_date")), config)
    score = F.col(config.score)
    people = (rows.groupBy("export_date", "next_date", config.name,
                           F.coalesce(config.original_name, F.lit("")).alias(config.original_name))
              .agg(F.max(F.when(valid_score(score), score)).alias("_score")))
    sides = F.array(F.struct(F.col("export_date").alias("_date"), F.lit(True).alias("_new")),
                    F.struct(F.col("next_date").alias("_date"), F.lit(False).alias("_new")))
    new = F.col("_new")
    compared = (people.select(config.name, config.original_name, "_score", F.inline(sides))
                .where(F.col("_date").isNotNull())
                .groupBy(F.col("_date").alias("export_date"), config.name, config.original_name)
                .agg(F.bool_or(new).alias("_is"), F.bool_or(~new).alias("_was"),
                     F.max(F.when(~new, F.col("_score"))).alias("old_popularity"),
                     F.max(F.when(new, F.col("_score"))).alias("new_popularity")))
    change = (F.when(~F.col("_was"), "added").when(~F.col("_is"), "removed")
              .when(~F.col("old_popularity").eqNullSafe(F.col("new_popularity")), "changed"))
    return (compared.withColumn("change", change).where(F.col("change").isNotNull())
            .select("export_date", config.name, config.original_name, "change",
                    "old_popularity", "new_popularity"))


def run_export_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return export_changes(tables.export_files(spark, root))
