"""Cleaning and labelling of people rows.

All operators here are narrow (no shuffle): they run inside the scan's whole-stage
code-generated stage, and the NULL-key filter is pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.functions.labels import gender_label, popularity_tier
from marquee.operators.joins import broadcast_if_small
from marquee.sources import tables


def empty_to_null(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Turn an exactly empty department into NULL; nothing is trimmed."""
    dept = config.department
    return df.withColumn(dept, F.nullif(F.col(dept), F.lit("")))


def drop_missing_keys(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Drop rows where any key column (name or department) is NULL.

    Written as ``IS NOT NULL`` predicates (not ``dropna``) so they reach the Parquet
    reader as pushed filters.
    """
    cond = None
    for key in config.key_columns:
        c = F.col(key).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def decode_gender(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    return df.withColumn(config.gender_label, gender_label(F.col(config.gender), config))


def add_popularity_tier(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    return df.withColumn(config.tier, popularity_tier(F.col(config.score), config))


def clean_people(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Empty department to NULL, drop rows missing a key, add gender label and tier.

    Every input column is kept unchanged (extra columns included), then the two labels.
    """
    return (df.transform(empty_to_null, config)
              .transform(drop_missing_keys, config)
              .transform(decode_gender, config)
              .transform(add_popularity_tier, config))


def kept_by_cleaning(config: PeopleConfig = PEOPLE) -> Column:
    """Predicate on raw rows: True exactly for the rows ``clean_people`` keeps."""
    cond = None
    for key in config.key_columns:
        value = F.col(key)
        if key == config.department:
            value = F.nullif(value, F.lit(""))
        c = value.isNotNull()
        cond = c if cond is None else cond & c
    return cond


def rejection_reason(config: PeopleConfig = PEOPLE) -> Column:
    """First failed rule of a raw row, NULL for rows the cleaning step keeps."""
    dept = F.col(config.department)
    return (F.when(F.col(config.name).isNull(), F.lit("missing_name"))
             .when(dept.isNull() | (dept == ""), F.lit("missing_department")))


def quarantine_split(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Every raw row with its ``reason`` (NULL when accepted); one pass, no shuffle."""
    return df.withColumn("reason", rejection_reason(config))


def quarantine_bad_rows(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """The rejected rows only, with all input columns and the reason."""
    return quarantine_split(df, config).where(F.col("reason").isNotNull())


def decode_gender_lookup(df: DataFrame, codes: DataFrame,
                         config: PeopleConfig = PEOPLE) -> DataFrame:
    """Label genders from a code list instead of fixed rules.

    The code list is a dimension table: it is broadcast after a size check, so the
    feed is never shuffled. Codes missing from the list and NULL give ``unknown``.
    """
    lookup = codes.select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    joined = df.join(broadcast_if_small(lookup), F.col(config.gender) == F.col("_code"), "left")
    return (joined.withColumn(config.gender_label, F.coalesce("_label", F.lit(config.unknown)))
                  .drop("_code", "_label"))


def unknown_gender_codes(df: DataFrame, codes: DataFrame,
                         config: PeopleConfig = PEOPLE) -> DataFrame:
    """Row counts of gender values that are NULL or absent from the code list.

    The feed is pre-aggregated to one row per gender value before the anti-join,
    so the join touches a handful of rows whatever the feed size.
    """
    counts = df.groupBy(config.gender).agg(F.count(F.lit(1)).alias("rows"))
    known = codes.select(F.col("code").alias(config.gender))
    return counts.join(broadcast_if_small(known), config.gender, "left_anti")


# ---- runs over the feed tables -------------------------------------------------------

def run_empty_to_null(spark: SparkSession, root: str) -> DataFrame:
    return empty_to_null(tables.person_updates(spark, root))


def run_drop_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    return drop_missing_keys(tables.person_updates(spark, root))


def run_decode_gender(spark: SparkSession, root: str) -> DataFrame:
    return (decode_gender(tables.person_updates(spark, root))
            .select("batch_id", "line_no", "gender", "gender_label"))


def run_popularity_tier(spark: SparkSession, root: str) -> DataFrame:
    return (add_popularity_tier(tables.person_updates(spark, root))
            .select("batch_id", "line_no", "popularity", "popularity_tier"))


def run_clean_people(spark: SparkSession, root: str) -> DataFrame:
    return clean_people(tables.person_updates(spark, root))


def run_quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_bad_rows(tables.person_updates(spark, root))


def run_decode_gender_lookup(spark: SparkSession, root: str) -> DataFrame:
    df = decode_gender_lookup(tables.person_updates(spark, root), tables.gender_codes(spark, root))
    return df.select("batch_id", "line_no", "gender", "gender_label")


def run_unknown_gender_codes(spark: SparkSession, root: str) -> DataFrame:
    return unknown_gender_codes(tables.person_updates(spark, root),
                                tables.gender_codes(spark, root))


# ---- the same results in DuckDB SQL, checked by the tests -------------------------

GENDER_LABEL_SQL = ("CASE gender WHEN 1 THEN 'Female' WHEN 2 THEN 'Male' "
                    "WHEN 3 THEN 'Other' ELSE 'Unknown' END")
POPULARITY_TIER_SQL = ("CASE WHEN popularity >= 40 THEN 'A-list' WHEN popularity >= 20 "
                       "THEN 'B-list' WHEN popularity >= 10 THEN 'C-list' ELSE 'Unknown' END")

EMPTY_TO_NULL_SQL = """
SELECT * REPLACE (NULLIF(known_for_department, '') AS known_for_department)
FROM person_updates
"""

DROP_MISSING_KEYS_SQL = """
SELECT * FROM person_updates WHERE name IS NOT NULL AND known_for_department IS NOT NULL
"""

DECODE_GENDER_SQL = f"""
SELECT batch_id, line_no, gender, {GENDER_LABEL_SQL} AS gender_label FROM person_updates
"""

POPULARITY_TIER_ONLY_SQL = f"""
SELECT batch_id, line_no, popularity, {POPULARITY_TIER_SQL} AS popularity_tier
FROM person_updates
"""

CLEAN_PEOPLE_SQL = f"""
SELECT *, {GENDER_LABEL_SQL} AS gender_label, {POPULARITY_TIER_SQL} AS popularity_tier
FROM ({EMPTY_TO_NULL_SQL})
WHERE name IS NOT NULL AND known_for_department IS NOT NULL
"""

QUARANTINE_BAD_ROWS_SQL = """
SELECT *, CASE WHEN name IS NULL THEN 'missing_name' ELSE 'missing_department' END AS reason
FROM person_updates
WHERE name IS NULL OR known_for_department IS NULL OR known_for_department = ''
"""

DECODE_GENDER_LOOKUP_SQL = """
SELECT p.batch_id, p.line_no, p.gender, COALESCE(g.label, 'Unknown') AS gender_label
FROM person_updates p LEFT JOIN gender_codes g ON p.gender = g.code
"""

UNKNOWN_GENDER_CODES_SQL = """
SELECT gender, COUNT(*) AS rows FROM person_updates
WHERE gender IS NULL OR gender NOT IN (SELECT code FROM gender_codes)
GROUP BY gender
"""
