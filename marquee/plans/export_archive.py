"""The daily job run for all delivered exports: one cleaned table by export date.

A corrected export arrives as a new delivery for the same date and replaces the earlier one.
The backfill can be run for all dates or for a few; either way the table comes out the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.operators import quality
from marquee.operators.joins import broadcast_if_small
from marquee.operators.report import REPORT_CREATED_AT, now_text
from marquee.plans.daily_job import JobPaths
from marquee.plans.file_jobs import file_rows, load_exports, people_rows, publish
from marquee.sources import sinks, tables
from marquee.workspace import new_folder

ARCHIVE_COLUMNS = ("export_date", "file_id", "record_no", "name", "gender", "known_for_department", "original_name",
                   "popularity", "gender_label", "popularity_tier")


def archive_exports(files: DataFrame, output_root: str, dates: list[dt.date] | None = None,
                    config: PeopleConfig = PEOPLE, created_at: str | None = None) -> DataFrame:
    """Clean and report on each export date's last delivered file that passes both gates.

    Under ``output_root``, by export date: the cleaned table, three reports, a copy by department, a text
    report, ``status`` (outcome and message) and ``rejected`` (files stopped by a gate, with the reason).
    ``dates`` limits the run to some export dates and leaves the others as they are. Returns the
    cleaned table of all dates, with the fields of further columns in the map ``extra``.
    """
    spark, paths = files.sparkSession, JobPaths(output_root)
    if dates is not None:
        files = files.where(F.col("export_date").isin(dates))
    loaded = load_exports(files, quality.passes_gates(config.min_rows, config.required_columns), config)
    missing = quality.missing_columns(F.col("header"), config.required_columns)
    reason = (F.when(F.col("data_records") <= config.min_rows, F.format_string(
                  f"%d records, need more than {config.min_rows}", F.col("data_records")))
               .when(missing != "", F.concat(F.lit("missing columns: "), missing)))
    judged = file_rows(loaded).select("export_date", "file_id", "received_at", reason.alias("reason"))
    last = (judged.where("reason is null").groupBy("export_date")
            .agg(F.max(F.struct("received_at", "file_id")).alias("last")).select("last.file_id"))
    people = people_rows(loaded, config).join(broadcast_if_small(last), "file_id", "left_semi").select(*ARCHIVE_COLUMNS, "extra")
    done = publish(people, paths, ("export_date",), created_at or now_text(), config, dates)
    n = F.col("cleaned_rows")
    outcome = F.when(n > config.quality_threshold, config.success_branch).otherwise(config.warning_branch)
    status = done.select("export_date", n, "avg_popularity", outcome.alias("outcome"), quality.status_text(outcome, n, config).alias("message"))
    rejected = judged.where("reason is not null").select("export_date", "file_id", "reason")
    for df, path in ((status, paths.status), (rejected, f"{output_root}/rejected")):
        sinks.write_parquet_counted(df.repartition("export_date"), path, partition_by=("export_date",), dynamic=dates is not None)
    return spark.read.schema(people.schema).parquet(paths.cleaned).select(people.columns)


def run_export_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """The archive of all exports, with three of the further columns that some of them have."""
    table = archive_exports(tables.export_files(spark, root), new_folder(spark, "export-archive"), created_at=REPORT_CREATED_AT)
    return table.select(*ARCHIVE_COLUMNS, *(F.col("extra")[name].alias(name) for name in ("id", "adult", "profile_path")))
