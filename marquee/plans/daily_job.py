"""The daily people job as Spark writes: cleaned table, report tables, partitioned copy,
text report, and the checks between them.

Each step reads what the previous one wrote (the cleaned table is the hand-off), so
the job can resume from any written output, and every write replaces its target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.config import PEOPLE, PeopleConfig
from marquee.operators import quality
from marquee.operators.analytics import (
    dept_stats,
    gender_distribution,
    report_head,
    top3_by_dept,
)
from marquee.operators.cleaning import (
    add_popularity_tier,
    clean_people,
    decode_gender,
    quarantine_split,
)
from marquee.operators.report import REPORT_CREATED_AT, now_text, report_for, report_lines
from marquee.sources import sinks, tables
from marquee.workspace import data_files, new_folder

REPORT_NAMES = ("dept_stats", "gender_distribution", "top3_by_dept")


@dataclass(frozen=True)
class JobPaths:
    """Output folders of one job under a root."""

    root: str

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    @property
    def partitioned(self) -> str:
        return f"{self.root}/partitioned"

    @property
    def text_report(self) -> str:
        return f"{self.root}/final_report"

    @property
    def status(self) -> str:
        return f"{self.root}/status"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def write_cleaned(raw: DataFrame, paths: JobPaths, config: PeopleConfig = PEOPLE) -> int:
    """Clean and write the people rows; returns the rows written, counted in the write."""
    return sinks.write_parquet_counted(clean_people(raw, config), paths.cleaned)


def build_reports(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> dict[str, DataFrame]:
    return {
        "dept_stats": dept_stats(cleaned, config),
        "gender_distribution": gender_distribution(cleaned, config),
        "top3_by_dept": top3_by_dept(cleaned, config),
    }


def write_reports(spark: SparkSession, paths: JobPaths,
                  config: PeopleConfig = PEOPLE) -> DataFrame:
    """Compute the three reports from the written cleaned table and write each one.

    Returns ``(report, path, rows)``.
    """
    cleaned = spark.read.parquet(paths.cleaned)
    writes = {name: (lambda df=df, name=name: sinks.write_parquet_counted(df, paths.report(name)))
              for name, df in build_reports(cleaned, config).items()}
    rows = sinks.write_concurrently(writes)
    written = [(name, paths.report(name), rows[name]) for name in writes]
    return spark.createDataFrame(written, "report string, path string, rows bigint")


def write_partitioned(spark: SparkSession, paths: JobPaths, config: PeopleConfig = PEOPLE,
                      files: int | None = None) -> int:
    cleaned = spark.read.parquet(paths.cleaned)
    return sinks.write_partitioned_copy(cleaned, paths.partitioned, config.department,
                                        files=files)


def cleaned_schema(spark: SparkSession, paths: JobPaths):
    return spark.read.parquet(paths.cleaned).schema


def read_partitioned(spark: SparkSession, paths: JobPaths, config: PeopleConfig = PEOPLE):
    """The whole partitioned copy, department declared as a string column."""
    return spark.read.schema(cleaned_schema(spark, paths)).parquet(paths.partitioned)


def write_text_report(spark: SparkSession, paths: JobPaths, cleaned_rows: int,
                      created_at: str, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Render the report from the stored report tables, reconcile, and write it.

    Raises ``QualityError`` when the report total differs from ``cleaned_rows``.
    Returns one row ``(row_count, avg_popularity, report_path, created_at)``.
    """
    quality.enforce_present(cleaned_rows, "integer row count of the cleaned table")
    stats = spark.read.parquet(paths.report("dept_stats"))
    genders = spark.read.parquet(paths.report("gender_distribution"))
    ranked = spark.read.parquet(paths.report("top3_by_dept"))
    quality.enforce(quality.report_reconcile(cleaned_rows, stats), "Report reconciliation")
    lines = report_lines(stats, genders, ranked, created_at, config, cleaned_rows=cleaned_rows)
    sinks.write_text_lines(lines, paths.text_report)
    # The folder holds exactly one part file (written by a single task).
    report_file = data_files(spark, paths.text_report)[0]
    return report_head(stats).select(F.col("total_rows").alias("row_count"), "avg_popularity",
                                     F.lit(report_file).alias("report_path"),
                                     F.lit(created_at).alias("created_at"))


# ---- runs over the feed tables -------------------------------------------------------

def _fresh(spark: SparkSession) -> JobPaths:
    return JobPaths(new_folder(spark, "people-job"))


def run_cleaned_table_write(spark: SparkSession, root: str) -> DataFrame:
    paths = _fresh(spark)
    rows = write_cleaned(tables.person_updates(spark, root), paths)
    return spark.createDataFrame([(rows, paths.cleaned)], "row_count bigint, path string")


def run_report_tables_write(spark: SparkSession, root: str) -> DataFrame:
    paths = _fresh(spark)
    write_cleaned(tables.person_updates(spark, root), paths)
    return write_reports(spark, paths)


def run_dept_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    paths = _fresh(spark)
    write_cleaned(tables.person_updates(spark, root), paths)
    write_partitioned(spark, paths)
    return (read_partitioned(spark, paths).groupBy(PEOPLE.department)
            .agg(F.count(F.lit(1)).alias("rows")))


def run_dept_partition_read(spark: SparkSession, root: str, department: str = "Acting"
                            ) -> DataFrame:
    paths = _fresh(spark)
    write_cleaned(tables.person_updates(spark, root), paths)
    write_partitioned(spark, paths)
    schema = cleaned_schema(spark, paths)
    back = sinks.read_partition(spark, paths.partitioned, schema, PEOPLE.department, department)
    return back.select(*schema.fieldNames())


def run_report_reconcile(spark: SparkSession, root: str) -> DataFrame:
    paths = _fresh(spark)
    rows = write_cleaned(tables.person_updates(spark, root), paths)
    stats = dept_stats(spark.read.parquet(paths.cleaned))
    return quality.report_reconcile(rows, stats)


def run_text_report_write(spark: SparkSession, root: str) -> DataFrame:
    paths = _fresh(spark)
    rows = write_cleaned(tables.person_updates(spark, root), paths)
    write_reports(spark, paths)
    return write_text_report(spark, paths, rows, REPORT_CREATED_AT)


def write_quarantine_split(raw: DataFrame, paths: JobPaths,
                           config: PeopleConfig = PEOPLE) -> dict[str, int]:
    """Write accepted rows (cleaned and labelled) and rejected rows (with their reason)
    in one pass over the input, as the two halves of a table split by ``verdict``.

    Input, accepted and rejected rows are counted in the same pass; the split raises
    ``QualityError`` unless accepted plus rejected equals the input.
    """
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    # Accepted rows never hold an empty department, so labelling them is all the
    # cleaning they need; rejected rows keep their columns exactly as delivered.
    split = (add_popularity_tier(decode_gender(quarantine_split(raw, config), config), config)
             .withColumn("verdict", verdict))
    obs = Observation("quarantine_split")
    counted = split.observe(obs, F.count(F.lit(1)).alias("input"),
                            F.count_if(F.col("verdict") == "accepted").alias("accepted"),
                            F.count_if(F.col("verdict") == "rejected").alias("rejected"))
    counted.write.mode("overwrite").partitionBy("verdict").parquet(paths.quarantine)
    counts = {k: int(v) for k, v in obs.get.items()}
    if counts.get("accepted", 0) + counts.get("rejected", 0) != counts.get("input", 0):
        raise quality.QualityError(f"Quarantine split does not add up: {counts}")
    return counts


def _split_table(spark: SparkSession, paths: JobPaths, raw: T.StructType) -> DataFrame:
    """Both halves of the split, also if one of them or both are empty."""
    empty = quarantine_split(spark.createDataFrame([], raw))
    schema = add_popularity_tier(decode_gender(empty)).withColumn("verdict", F.lit("")).schema
    return spark.read.schema(schema).parquet(paths.quarantine)


def accepted_rows(spark: SparkSession, paths: JobPaths, schema: T.StructType):
    """The cleaned table half of the split."""
    return _split_table(spark, paths, schema).where("verdict = 'accepted'").drop("reason", "verdict")


def rejected_rows(spark: SparkSession, paths: JobPaths, schema: T.StructType,
                  config: PeopleConfig = PEOPLE):
    """The quarantine half: raw columns (department as delivered) and the reason."""
    back = _split_table(spark, paths, schema).where("verdict = 'rejected'")
    return back.drop(config.gender_label, config.tier, "verdict")


def run_quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split the feed into the cleaned table and the quarantine; return the quarantine."""
    paths = _fresh(spark)
    raw = tables.person_updates(spark, root)
    write_quarantine_split(raw, paths)
    return rejected_rows(spark, paths, raw.schema).select(*raw.columns, "reason")


# ---- the same results in DuckDB SQL, checked by the tests -------------------------

_CLEANED_SQL = """
SELECT *, CASE gender WHEN 1 THEN 'Female' WHEN 2 THEN 'Male' WHEN 3 THEN 'Other'
               ELSE 'Unknown' END AS gender_label,
       CASE WHEN popularity >= 40 THEN 'A-list' WHEN popularity >= 20 THEN 'B-list'
            WHEN popularity >= 10 THEN 'C-list' ELSE 'Unknown' END AS popularity_tier
FROM (SELECT * REPLACE (NULLIF(known_for_department, '') AS known_for_department)
      FROM person_updates)
WHERE name IS NOT NULL AND known_for_department IS NOT NULL
"""

DEPT_PARTITIONED_WRITE_SQL = f"""
SELECT known_for_department, COUNT(*) AS rows FROM ({_CLEANED_SQL}) GROUP BY 1
"""

DEPT_PARTITION_READ_SQL = f"""
SELECT * FROM ({_CLEANED_SQL}) WHERE known_for_department = 'Acting'
"""

REPORT_RECONCILE_SQL = f"""
SELECT COUNT(*) AS cleaned_rows, COUNT(*) AS report_rows, 'OK' AS status FROM ({_CLEANED_SQL})
"""


def backfill_daily_reports(spark: SparkSession, feed: DataFrame, output_root: str,
                           created_at: str | None = None,
                           config: PeopleConfig = PEOPLE) -> DataFrame:
    """Render and write the text report of every export date in one job.

    Lines of each date go to ``output_root/export_date=<date>/`` as one UTF-8 file in
    line order (one task per date's report, which is a few dozen lines). Returns the
    written lines ``(export_date, line_no, line)``.
    """
    lines = report_for(clean_people(feed, config), created_at or now_text(), config,
                       by=("export_date",))
    sinks.write_text_lines(lines, output_root, partition_by=("export_date",))
    return lines
