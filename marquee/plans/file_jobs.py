"""The full daily job and the short ingest job, run for every delivered export file.

One Spark job handles all files at once: each file is a run keyed by ``file_id``. Every text
is parsed once, into a staged table that holds a row per file and the records of the files that
pass the gates; a file stopped by a gate is never loaded. Outputs are partitioned by
export date, so their folders don't grow with the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.operators import quality
from marquee.operators.analytics import (
    dept_stats,
    gender_distribution,
    report_head,
    top_k_by_group,
)
from marquee.operators.cleaning import clean_people
from marquee.operators.joins import broadcast_if_small
from marquee.operators.report import REPORT_CREATED_AT, now_text, report_lines
from marquee.plans.daily_job import JobPaths
from marquee.sources import csv_text, sinks, tables
from marquee.workspace import new_folder, path_exists

RUN = ("export_date", "file_id")
Gate = Callable[[Column, Column], Column]


def load_exports(files: DataFrame, admit: Gate, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Validate every file and load those that ``admit`` lets through, once, into a staged table.

    See ``csv_text.load_texts`` for its rows. Files without an ``export_date`` have NULL for it.
    """
    if "export_date" not in files.columns:
        files = files.withColumn("export_date", F.lit(None).cast("date"))
    keep = RUN + (("received_at",) if "received_at" in files.columns else ())
    return staged(csv_text.load_texts(files, config.required_columns, admit, keep=keep))


def load_export_paths(spark: SparkSession, path: str, admit: Gate, config: PeopleConfig = PEOPLE) -> DataFrame:
    """``load_exports`` for CSV files in storage, of any size but without line breaks in fields.

    ``file_id`` is a hash of the file's path, and ``export_date`` the date in its name, if any.
    """
    loaded = csv_text.load_csv_files(spark, path, config.required_columns, admit)
    date = F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1).try_cast("date")
    return staged(loaded.select(date.alias("export_date"), F.xxhash64("file_path").alias("file_id"), "*"))


def staged(loaded: DataFrame) -> DataFrame:
    folder = new_folder(loaded.sparkSession, "loaded-exports")
    loaded.write.parquet(folder)
    return loaded.sparkSession.read.schema(loaded.schema).parquet(folder)


def file_rows(loaded: DataFrame) -> DataFrame:
    """The rows of a load that stand for files."""
    return loaded.where("record_no = 0")


def people_rows(loaded: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """The cleaned records of a load, with the fields of further columns in ``extra``."""
    return clean_people(loaded.where("record_no > 0").select(*RUN, "record_no", *config.required_columns, "extra"), config)


def publish(people: DataFrame, paths: JobPaths, run: tuple[str, ...], created_at: str,
            config: PeopleConfig = PEOPLE, dates: list | None = None) -> DataFrame:
    """Write all outputs of the daily job for the cleaned ``people`` of each ``run``.

    These are the cleaned table, three reports, a copy by department, and text reports, of which
    the runs of an export date share a file. They replace earlier ones: all, or those of the export
    ``dates`` only. Raises ``QualityError`` unless each run's report total equals its
    cleaned rows. Returns ``cleaned_rows`` and ``avg_popularity`` per run.
    """
    spark, by_date, part = people.sparkSession, ("export_date",), dates is not None
    written = sinks.write_parquet_counted(people, paths.cleaned, partition_by=by_date, dynamic=part)

    def back(df: DataFrame, path: str) -> DataFrame:
        # Read with its schema, as a table without rows has no files to infer it from.
        found = spark.read.schema(df.schema).parquet(path).select(df.columns)
        return found.where(F.col("export_date").isin(dates)) if part else found

    cleaned = back(people, paths.cleaned)
    reports = {
        "dept_stats": dept_stats(cleaned, config, run),
        "gender_distribution": gender_distribution(cleaned, config, run),
        "top3_by_dept": top_k_by_group(cleaned, [*run, config.department], config.top_k, config),
    }
    writes = {name: (lambda df=df, name=name: sinks.write_parquet_counted(
                  df.repartition("export_date"), paths.report(name), partition_by=by_date, dynamic=part))
              for name, df in reports.items()}
    writes["partitioned"] = lambda: sinks.write_partitioned_copy(
        cleaned, paths.partitioned, config.department, extra_keys=by_date, dynamic=part)
    sinks.write_concurrently(writes)

    stats, genders, ranked = (back(df, paths.report(name)) for name, df in reports.items())
    counts = cleaned.groupBy(*run).agg(F.count(F.lit(1)).alias("cleaned_rows"))
    # A NULL date is a value like any other here, which a join by name would drop.
    totals = report_head(stats, run).select(F.struct(*run).alias("_run"), "total_rows", "avg_popularity")
    both = counts.join(totals, F.struct(*run).eqNullSafe(F.col("_run")), "full")
    summary = both.agg(
        F.count_if(~F.coalesce(F.col("cleaned_rows") == F.col("total_rows"), F.lit(False))).alias("mismatched"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("reported")).first()
    if summary.mismatched or summary.reported != written:
        raise quality.QualityError(
            f"Report reconciliation failed: {summary.mismatched} run(s) differ; "
            f"{summary.reported} reported against {written} written")
    lines = report_lines(stats, genders, ranked, created_at, config, by=run)
    sinks.write_text_lines(lines, paths.text_report, order=(*run, "line_no"), partition_by=by_date, dynamic=part)
    return both.select(*run, "cleaned_rows", "avg_popularity")


def report_on_loaded(loaded: DataFrame, output_root: str, config: PeopleConfig = PEOPLE,
                     created_at: str | None = None) -> DataFrame:
    """The full job from the load on; see ``full_people_report_job``."""
    spark, paths = loaded.sparkSession, JobPaths(output_root)
    missing = quality.missing_columns(F.col("header"), config.required_columns)
    runs = file_rows(loaded).select("file_id", F.col("data_records").alias("source_rows"), missing.alias("missing_columns"))
    gate_ok, schema_ok = F.col("source_rows") > config.min_rows, F.col("missing_columns") == ""
    per_file = spark.createDataFrame([], "file_id bigint, cleaned_rows bigint, avg_popularity double")
    # With no passing file nothing is written, unless an earlier run's outputs must give way.
    if not runs.where(gate_ok & schema_ok).isEmpty() or path_exists(spark, paths.cleaned):
        per_file = publish(people_rows(loaded, config), paths, RUN, created_at or now_text(), config).drop("export_date")
    ran = gate_ok & schema_ok
    n = F.coalesce(F.col("cleaned_rows"), F.lit(0)).cast("bigint")
    outcome = (F.when(~gate_ok, F.lit("failed_row_gate"))
                .when(~schema_ok, F.lit("failed_schema"))
                .when(n > config.quality_threshold, F.lit(config.success_branch))
                .otherwise(F.lit(config.warning_branch)))
    return runs.join(per_file, "file_id", "left").select(
        "file_id", "source_rows", "missing_columns", F.when(ran, n).alias("cleaned_rows"),
        F.when(ran, F.coalesce(F.col("avg_popularity"), F.lit(0.0))).alias("avg_popularity"),
        outcome.alias("outcome"), F.when(ran, quality.status_text(outcome, n, config)).alias("message"))


def full_people_report_job(spark: SparkSession, files: DataFrame, output_root: str,
                           config: PeopleConfig = PEOPLE,
                           created_at: str | None = None) -> DataFrame:
    """Gates, load, clean, three reports, partitioned copy, text report and status per file.

    ``created_at`` (yyyy-MM-ddTHH:mm:ss) is printed in the reports; by default the
    current local time. Returns one row per file: ``file_id, source_rows,
    missing_columns, cleaned_rows, avg_popularity, outcome, message``.
    """
    admit = quality.passes_gates(config.min_rows, config.required_columns)
    return report_on_loaded(load_exports(files, admit, config), output_root, config, created_at)


# Columns the cleaning step reads; a file lacking one cannot be loaded and cleaned.
LOAD_COLUMNS = ("name", "gender", "known_for_department", "popularity")


def ingest_loaded(loaded: DataFrame, output_root: str, config: PeopleConfig = PEOPLE) -> DataFrame:
    """The ingest job from the load on; see ``ingest_people_job``."""
    spark, out = loaded.sparkSession, JobPaths(f"{output_root}/taskflow")
    gated = F.col("validated_rows") <= config.min_rows
    outcome = (F.when(gated, F.lit("failed_row_gate"))
                .when(quality.missing_columns(F.col("header"), LOAD_COLUMNS) != "", F.lit("failed_load"))
                .when(F.col("loaded_rows") != F.col("validated_rows"), F.lit("count_mismatch"))
                .otherwise(F.lit("written")))
    counts = loaded.where("record_no > 0").groupBy("file_id").agg(F.count("*").alias("loaded_rows"))
    checked = (file_rows(loaded).select("file_id", "header", F.col("data_records").alias("validated_rows"))
               .join(counts, "file_id", "left").fillna(0, ["loaded_rows"])
               .select("file_id", "validated_rows", F.when(~gated, F.col("loaded_rows")).alias("loaded_rows"), outcome.alias("outcome")))
    to_write = checked.where("outcome = 'written'").select("file_id")
    cleaned = spark.createDataFrame([], "file_id bigint, cleaned_rows bigint")
    if not to_write.isEmpty() or path_exists(spark, out.cleaned):
        people = people_rows(loaded, config).join(broadcast_if_small(to_write), "file_id", "left_semi")
        sinks.write_parquet_counted(people, out.cleaned, partition_by=("export_date",))
        cleaned = (spark.read.schema(people.schema).parquet(out.cleaned).groupBy("file_id")
                   .agg(F.count(F.lit(1)).alias("cleaned_rows")))
    return checked.join(cleaned, "file_id", "left").select(
        "file_id", "validated_rows", "loaded_rows",
        F.when(F.col("outcome") == "written", F.coalesce("cleaned_rows", F.lit(0))).cast("bigint").alias("cleaned_rows"), "outcome")


def ingest_people_job(spark: SparkSession, files: DataFrame, output_root: str,
                      config: PeopleConfig = PEOPLE) -> DataFrame:
    """Row gate, load, count reconciliation, clean and write under ``output_root``.

    A file stopped by the row gate is never loaded, so its ``loaded_rows`` is NULL. No header check is
    made beyond the columns the cleaning step needs. Only loadable files with as many loaded
    as validated records are cleaned and written. Returns one row per file:
    ``file_id, validated_rows, loaded_rows, cleaned_rows, outcome``.
    """
    return ingest_loaded(load_exports(files, quality.passes_row_gate(config.min_rows), config), output_root, config)


def run_full_people_report_job(spark: SparkSession, root: str) -> DataFrame:
    return full_people_report_job(spark, tables.export_files(spark, root),
                                  new_folder(spark, "full-job"), created_at=REPORT_CREATED_AT)


def run_ingest_people_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_people_job(spark, tables.export_files(spark, root),
                             new_folder(spark, "ingest-job"))


def run_csv_export_scan(spark: SparkSession, root: str) -> DataFrame:
    return csv_text.parse_people_texts(tables.export_files(spark, root),
                                       PEOPLE.required_columns)


def full_people_report_job_for_path(spark: SparkSession, path: str, output_root: str,
                                    config: PeopleConfig = PEOPLE,
                                    created_at: str | None = None) -> DataFrame:
    """The full job over CSV files in storage (a file or a folder of files), each of any size."""
    admit = quality.passes_gates(config.min_rows, config.required_columns)
    return report_on_loaded(load_export_paths(spark, path, admit, config), output_root, config, created_at)


def ingest_people_job_for_path(spark: SparkSession, path: str, output_root: str,
                               config: PeopleConfig = PEOPLE) -> DataFrame:
    """The ingest job over CSV files in storage (a file or a folder of files), each of any size."""
    return ingest_loaded(load_export_paths(spark, path, quality.passes_row_gate(config.min_rows), config), output_root, config)
