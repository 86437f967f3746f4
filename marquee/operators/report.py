"""Rendering of the text report as ordered lines.

The report is built as a small DataFrame of ``(line_no, line)``: one ``select`` per
section, a union, and a ``row_number`` over (section, key, position). With ``by`` keys
(a file id, an export date) one report per run is rendered in the same job; lines of
different runs never mix.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.functions.text import fixed4, plain_double, text_or_none
from marquee.operators.analytics import (
    dept_stats,
    gender_distribution,
    report_head,
    top_departments,
    top_k_by_group,
)
from marquee.operators.cleaning import clean_people
from marquee.operators.joins import materialize
from marquee.sources import tables

TIMESTAMP_FORMAT = "%Y-%m-%dT%H:%M:%S"


def now_text() -> str:
    """Current local time, to the second, as the report prints it."""
    return datetime.now().strftime(TIMESTAMP_FORMAT)


def _lines(df: DataFrame, by: tuple[str, ...], section: int, key: Column, pos: Column,
           line: Column) -> DataFrame:
    return df.select(*by, F.lit(section).alias("_section"), key.cast("string").alias("_key"),
                     pos.cast("int").alias("_pos"), line.alias("line"))


def _fixed(df: DataFrame, by: tuple[str, ...], section: int, texts: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(i + 1).alias("_pos"), F.lit(t).alias("line"))
                        for i, t in enumerate(texts)])
    return df.select(*by, F.inline(entries)).select(
        *by, F.lit(section).alias("_section"), F.lit("").alias("_key"), "_pos", "line")


def report_lines(stats: DataFrame, genders: DataFrame, ranked: DataFrame,
                 created_at: str, config: PeopleConfig = PEOPLE,
                 by: tuple[str, ...] = (), cleaned: DataFrame | None = None,
                 cleaned_rows: int | None = None) -> DataFrame:
    """Ordered report lines from the three reports of one run (or of each run in ``by``).

    ``stats``, ``genders`` and ``ranked`` are ``dept_stats``, ``gender_distribution``
    and the top-k ranking. The cleaned count printed in the header is, per run,
    ``cleaned`` (``by`` keys and ``cleaned_rows``) or, for a single report,
    ``cleaned_rows``, as recorded when the cleaned table was written; by default it is
    the report total.
    """
    labels = config.labels
    dept = config.department
    head = report_head(stats, by)
    if cleaned is not None and by:
        head = head.join(cleaned.select(*by, "cleaned_rows"), list(by), "left")
    elif cleaned_rows is not None:
        head = head.withColumn("cleaned_rows", F.lit(cleaned_rows).cast("bigint"))
    else:
        head = head.withColumn("cleaned_rows", F.col("total_rows"))

    def entry(pos: int, line: Column) -> Column:
        return F.struct(F.lit(pos).alias("_pos"), line.alias("line"))

    header_entries = F.array(
        entry(1, F.lit(labels.title)),
        entry(2, F.lit(f"{labels.created_at}: {created_at}")),
        entry(3, F.format_string(f"{labels.total_rows}: %d", F.col("total_rows"))),
        entry(4, F.format_string(f"{labels.cleaned_rows}: %d", F.col("cleaned_rows"))),
        entry(5, F.concat(F.lit(f"{labels.average}: "), fixed4(F.col("avg_popularity")))),
        entry(6, F.lit("")),
        entry(7, F.lit(labels.top_departments)),
    )
    parts = [head.select(*by, F.inline(header_entries)).select(
        *by, F.lit(0).alias("_section"), F.lit("").alias("_key"), "_pos", "line")]

    top = top_departments(stats, config.top_n, config, by)
    parts.append(_lines(top, by, 1, F.lit(""), F.col("position"),
                        F.concat(text_or_none(F.col(dept)), F.lit(": "),
                                 F.col("person_count").cast("string"),
                                 F.lit(f", {labels.department_average} "),
                                 fixed4(F.col("avg_popularity")))))
    parts.append(_fixed(head, by, 2, ["", labels.gender_distribution]))
    gw = Window.partitionBy(*by).orderBy(F.desc("person_count"), F.asc(config.gender_label))
    parts.append(_lines(genders.withColumn("_rank", F.row_number().over(gw)), by, 3, F.lit(""),
                        F.col("_rank"),
                        F.concat(text_or_none(F.col(config.gender_label)), F.lit(": "),
                                 F.col("person_count").cast("string"))))
    parts.append(_fixed(head, by, 4, ["", labels.top_in_department]))
    parts.append(_lines(ranked, by, 5, F.col(dept), F.col("row_number"),
                        F.concat_ws(" | ", text_or_none(F.col(dept)),
                                    F.col("row_number").cast("string"),
                                    text_or_none(F.col(config.name)),
                                    plain_double(F.col(config.score)))))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    order = Window.partitionBy(*by).orderBy("_section", "_key", "_pos")
    return lines.select(*by, F.row_number().over(order).alias("line_no"), "line")


def report_for(cleaned: DataFrame, created_at: str, config: PeopleConfig = PEOPLE,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Report lines straight from cleaned rows.

    The three reports are computed once each; the lines are rendered from those small tables.
    """
    stats = materialize(dept_stats(cleaned, config, by))
    genders = materialize(gender_distribution(cleaned, config, by))
    ranked = materialize(top_k_by_group(cleaned, [*by, config.department], config.top_k, config))
    return report_lines(stats, genders, ranked, created_at, config, by)


# Fixed creation time of the registered report queries, so reruns give equal lines.
REPORT_CREATED_AT = "2026-07-01T00:00:00"


def run_report_lines(spark: SparkSession, root: str) -> DataFrame:
    cleaned = clean_people(tables.person_updates(spark, root))
    return report_for(cleaned, REPORT_CREATED_AT)


def run_daily_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """One full report per export date, as a backfill of the daily job would write."""
    cleaned = clean_people(tables.person_updates(spark, root))
    return report_for(cleaned, REPORT_CREATED_AT, by=("export_date",))
