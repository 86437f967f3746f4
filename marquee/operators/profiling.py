"""Profiles of the people feed: per-column counts, spelling variants of departments and
of person names."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import tables

# Leading and trailing white space in the Unicode sense.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, NULLs, exact empty strings (string columns only) and distinct values per column.

    Each column is profiled by an aggregate of its own that reads only that column, so no
    row is copied once per column to count distinct values. These compare values exactly
    and count every NaN as one value.
    """
    def profile(field: T.StructField) -> DataFrame:
        c = F.col(f"`{field.name}`")
        empty = F.count_if(c == "") if isinstance(field.dataType, T.StringType) else F.lit(None)
        return df.agg(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                      F.count_if(c.isNull()).alias("null_count"), empty.cast("bigint").alias("empty_count"),
                      F.count_distinct(c).alias("distinct_count"))

    return reduce(DataFrame.unionByName, map(profile, df.schema.fields))


def _case_folded_udf():
    def fold(values: pd.Series) -> pd.Series:
        return values.map(lambda s: None if s is None else s.casefold())

    return F.pandas_udf(fold, T.StringType())


# Full Unicode case folding, which Spark's ``lower`` does not do (``ß`` equals ``SS``).
case_folded = _case_folded_udf()


def department_variants(df: DataFrame, column: str = "known_for_department") -> DataFrame:
    """Spellings of one department that differ only in case or surrounding white space.

    The feed is first reduced to one row per raw spelling; grouping and choice of the
    dominant spelling then run over those few rows.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("raw_value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    normal = case_folded(F.regexp_replace(F.col("raw_value"), EDGE_SPACE, ""))
    spelled = counts.withColumn("_norm", normal).where(F.col("_norm") != "")
    group = Window.partitionBy("_norm")
    rank = Window.partitionBy("_norm").orderBy(F.desc("rows"), F.asc("raw_value"))
    return (spelled
            .withColumn("canonical", F.first("raw_value").over(
                rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("spellings", F.count(F.lit(1)).over(group).cast("int"))
            .select("raw_value", "rows", "canonical", "spellings"))


def normal_name(name: str | None) -> str | None:
    """NFC composition, trimmed, inner white space collapsed to one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


def _normal_names_udf():
    # Built from a closure so the function travels to Python workers by value: the
    # workers need not be able to import this package.
    def normalise(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else
                         " ".join(unicodedata.normalize("NFC", s).split()).casefold())

    return F.pandas_udf(normalise, T.StringType())


# Vectorised ``normal_name`` over Arrow batches.
normal_names = _normal_names_udf()


def person_name_variants(df: DataFrame) -> DataFrame:
    """Per person: distinct raw names and distinct normalised names.

    Distinct ``(person, name)`` pairs are formed in Spark first, so the normaliser runs
    once per spelling rather than once per update.
    """
    pairs = df.where(F.col("name").isNotNull()).select("person_id", "name").distinct()
    normed = pairs.withColumn("_norm", normal_names(F.col("name")))
    return (normed.groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("raw_names"),
                 F.count_distinct(F.when(F.col("_norm") != "", F.col("_norm")))
                 .alias("normal_names")))


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(tables.person_updates(spark, root))


def run_department_variants(spark: SparkSession, root: str) -> DataFrame:
    return department_variants(tables.person_updates(spark, root))


def run_person_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return person_name_variants(tables.person_updates(spark, root))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"COUNT(*) FILTER (WHERE {c} = '') " if text else "CAST(NULL AS BIGINT) ")
    + f"AS empty_count, COUNT(DISTINCT {c}) AS distinct_count FROM person_updates"
    for c, text in [("person_id", False), ("name", True), ("gender", False),
                    ("known_for_department", True), ("original_name", True),
                    ("popularity", False), ("export_date", False), ("updated_at", False),
                    ("received_at", False), ("batch_id", False), ("line_no", False)])

DEPARTMENT_VARIANTS_SQL = r"""
WITH c AS (
  SELECT known_for_department AS raw_value, COUNT(*) AS rows,
         lower(regexp_replace(known_for_department, '^\s+|\s+$', '', 'g')) AS norm
  FROM person_updates WHERE known_for_department IS NOT NULL GROUP BY known_for_department
)
SELECT raw_value, rows,
       FIRST(raw_value) OVER (PARTITION BY norm ORDER BY rows DESC, raw_value
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         AS canonical,
       CAST(COUNT(*) OVER (PARTITION BY norm) AS INTEGER) AS spellings
FROM c WHERE norm <> ''
"""
