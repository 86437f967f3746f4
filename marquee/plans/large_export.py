"""The daily people job on one CSV export of any size.

Spark's CSV reader splits the file across tasks, so one very large file keeps the whole
cluster busy. Columns beyond the required ones stay in the outputs that hold people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.config import PEOPLE, PeopleConfig
from marquee.operators import quality
from marquee.operators.cleaning import clean_people
from marquee.operators.report import now_text
from marquee.plans import daily_job
from marquee.sources import csv_text, sinks


def large_export_job(spark: SparkSession, path: str, output_root: str,
                     extra_types: dict[str, str] | None = None, config: PeopleConfig = PEOPLE,
                     created_at: str | None = None) -> DataFrame:
    """Gate, clean, report on and copy the people of the export at ``path``.

    ``path`` is a CSV file, or a folder of its parts with a header each; no field may hold a
    line break. ``extra_types`` types further columns; those not named stay texts. Outputs
    under ``output_root`` replace earlier ones: cleaned table, three reports, copy by department,
    text report and status line. Without all required columns, or with no more than
    ``config.min_rows`` records, nothing is written. Returns the cleaned table, without rows
    in that case.
    """
    types = csv_text.PEOPLE_TYPES | (extra_types or {})
    found = csv_text.read_csv_splittable(spark, path, types=types)
    missing = [c for c in config.required_columns if c not in found.columns]
    rows = csv_text.read_csv_splittable(spark, path, (*found.columns, *missing), types)
    people = clean_people(rows, config)
    if missing or rows.count() <= config.min_rows:
        return people.limit(0)
    paths = daily_job.JobPaths(output_root)
    written = daily_job.write_cleaned(rows, paths, config)
    daily_job.write_reports(spark, paths, config)
    daily_job.write_partitioned(spark, paths, config)
    daily_job.write_text_report(spark, paths, written, created_at or now_text(), config)
    status = quality.branch_message(quality.quality_branch(written, config), written, config)
    sinks.write_text_lines(spark.createDataFrame([(1, status)], "line_no int, line string"), paths.status)
    return spark.read.schema(people.schema).parquet(paths.cleaned)
