"""Verdict tables of the people jobs and their enforcement.

Every check returns a DataFrame of verdicts (one row per file, or one row per run)
and never raises; ``enforce`` is the separate step that raises where a job must stop.
Only failing verdict rows are ever brought to the driver, and only a few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.operators.analytics import dept_stats, report_totals
from marquee.operators.cleaning import CLEAN_PEOPLE_SQL, clean_people
from marquee.sources import csv_text, tables

OK = "OK"
FAILED = "FAILED"


def _status(ok: Column) -> Column:
    return F.when(ok, F.lit(OK)).otherwise(F.lit(FAILED))


def source_row_gate(outline: DataFrame, min_rows: int = PEOPLE.min_rows) -> DataFrame:
    """Data records per file and ``OK`` only when strictly above ``min_rows``."""
    return outline.select("file_id", F.col("data_records").alias("row_count"),
                          _status(F.col("data_records") > min_rows).alias("status"))


def missing_columns(header: Column, required: tuple[str, ...]) -> Column:
    """Required names absent from a header, sorted and joined by ', ' ('' when none)."""
    wanted = F.array(*[F.lit(c) for c in required])
    return F.array_join(F.array_sort(F.array_except(wanted, header)), ", ")


def schema_check(outline: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Exact, case-sensitive test that each header holds the required column names."""
    missing = missing_columns(F.col("header"), config.required_columns)
    return outline.select("file_id", F.col("header").alias("columns"),
                          missing.alias("missing"), _status(missing == "").alias("status"))


def load_counts(loaded: DataFrame) -> DataFrame:
    """Per file of a load (``csv_text.load_texts``): ``header``, the validated ``data_records``
    and ``loaded_rows``, counted over the loaded records."""
    return loaded.groupBy("file_id").agg(
        F.max("header").alias("header"), F.max("data_records").alias("data_records"),
        F.count_if(F.col("record_no") > 0).alias("loaded_rows"))


def load_profile(counts: DataFrame, engine_version: str) -> DataFrame:
    """Loaded records per file, the header's column names in order, and the engine release."""
    return counts.select("file_id", F.col("loaded_rows").alias("row_count"),
                         F.col("header").alias("columns"),
                         F.lit(engine_version).alias("engine_version"))


def passes_row_gate(min_rows: int):
    """``admit`` condition of the row gate: strictly more than ``min_rows`` records."""
    return lambda header, n: n > min_rows


def passes_gates(min_rows: int, required: tuple[str, ...]):
    """``admit`` condition of the row gate and the header check together."""
    return lambda header, n: (n > min_rows) & (missing_columns(header, required) == "")


def load_reconcile(counts: DataFrame, min_rows: int = PEOPLE.min_rows) -> DataFrame:
    """Validation passed and the loaded count equals the validated count."""
    validated = F.col("data_records")
    passed = validated > min_rows
    return counts.select("file_id", validated.alias("validated_rows"), _status(passed).alias("validation"),
                         "loaded_rows", _status(passed & (F.col("loaded_rows") == validated)).alias("status"))


def report_reconcile(cleaned_rows: int | None, stats: DataFrame) -> DataFrame:
    """Compare the cleaned count recorded at write time with the report's total."""
    totals = report_totals(stats)
    recorded = F.lit(cleaned_rows).cast("bigint")
    return totals.select(recorded.alias("cleaned_rows"),
                         F.col("total_rows").alias("report_rows"),
                         _status(F.coalesce(recorded == F.col("total_rows"), F.lit(False)))
                         .alias("status"))


def quality_gate(totals: DataFrame, config: PeopleConfig = PEOPLE,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """``success_branch`` when the report total is above the threshold, else the warning."""
    n = F.col("total_rows")
    branch = F.when(n > config.quality_threshold, F.lit(config.success_branch)) \
              .otherwise(F.lit(config.warning_branch))
    return totals.select(*by, n.alias("row_count"), branch.alias("branch"))


def status_text(branch: Column, n: Column, config: PeopleConfig = PEOPLE) -> Column:
    return (F.when(branch == config.success_branch,
                   F.format_string(config.success_message, n))
             .otherwise(F.format_string(config.warning_message, n)))


def status_message(gate: DataFrame, config: PeopleConfig = PEOPLE,
                   by: tuple[str, ...] = ()) -> DataFrame:
    return gate.select(*by, "branch", "row_count",
                       status_text(F.col("branch"), F.col("row_count"), config).alias("message"))


class QualityError(ValueError):
    """A verdict that must stop the job."""


def enforce(verdicts: DataFrame, what: str, status_col: str = "status",
            detail: str | None = None, sample: int = 10) -> None:
    """Raise ``QualityError`` when any verdict row is not ``OK``.

    The message names up to ``sample`` failing rows and says how many more there are.
    """
    failing = verdicts.where(F.col(status_col) != OK)
    rows = failing.limit(sample).collect()
    if rows:
        shown = "; ".join(
            str(r[detail]) if detail else ", ".join(f"{k}={v}" for k, v in r.asDict().items())
            for r in rows)
        more = failing.count() - len(rows)
        raise QualityError(f"{what} failed: {shown}" + (f"; and {more} more" if more else ""))


def enforce_present(value, what: str):
    """Raise when an upstream result is missing (None)."""
    if value is None or isinstance(value, bool):
        raise QualityError(f"Missing {what}")
    return value


def quality_branch(total: int | None, config: PeopleConfig = PEOPLE) -> str:
    """The branch for a report total already brought to the driver; a missing (or
    boolean) total raises instead of defaulting."""
    n = int(enforce_present(total, "report row count"))
    return config.success_branch if n > config.quality_threshold else config.warning_branch


def branch_message(branch: str, total: int, config: PeopleConfig = PEOPLE) -> str:
    template = config.success_message if branch == config.success_branch \
        else config.warning_message
    return template % int(total)


def enforce_schema(verdicts: DataFrame) -> None:
    """Raise listing the missing columns of the first failing files."""
    enforce(verdicts, "Schema check (missing columns)", detail="missing")


def enforce_row_gate(verdicts: DataFrame, min_rows: int = PEOPLE.min_rows) -> None:
    enforce(verdicts, f"Row gate (expected more than {min_rows} rows)")


# ---- runs over the feed tables -------------------------------------------------------

def _outline(spark: SparkSession, root: str) -> DataFrame:
    return csv_text.file_outline(tables.export_files(spark, root))


def run_source_row_gate(spark: SparkSession, root: str) -> DataFrame:
    return source_row_gate(_outline(spark, root))


def run_schema_check(spark: SparkSession, root: str) -> DataFrame:
    return schema_check(_outline(spark, root))


def _load_counts(spark: SparkSession, root: str) -> DataFrame:
    return load_counts(csv_text.load_texts(tables.export_files(spark, root), PEOPLE.required_columns))


def run_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return load_profile(_load_counts(spark, root), spark.version)


def run_load_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return load_reconcile(_load_counts(spark, root))


def _report_total(spark: SparkSession, root: str) -> DataFrame:
    return report_totals(dept_stats(clean_people(tables.person_updates(spark, root))))


def run_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality_gate(_report_total(spark, root))


def run_status_message(spark: SparkSession, root: str) -> DataFrame:
    return status_message(quality_gate(_report_total(spark, root)))


# ---- the same results in DuckDB SQL, checked by the tests -------------------------

QUALITY_GATE_SQL = f"""
SELECT COUNT(*) AS row_count,
       CASE WHEN COUNT(*) > 100 THEN 'notify_success' ELSE 'notify_warning' END AS branch
FROM ({CLEAN_PEOPLE_SQL})
"""

STATUS_MESSAGE_SQL = f"""
SELECT branch, row_count,
       CASE WHEN branch = 'notify_success'
            THEN 'Pipeline finished successfully: ' || row_count || ' rows processed'
            ELSE 'WARNING: fewer rows than expected — ' || row_count END AS message
FROM ({QUALITY_GATE_SQL})
"""
