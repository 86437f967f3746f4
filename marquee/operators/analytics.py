"""Group statistics, rankings and totals over cleaned people rows.

Every grouping here is a hash aggregate with a map-side partial step, so a department
holding most rows is combined inside each scan task before the shuffle. Per-group
rankings keep a literal ``row_number <= k`` so Spark plans a partial
``WindowGroupLimit`` ahead of the exchange: at most ``k`` rows per group and task move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.functions.labels import valid_score
from marquee.operators.cleaning import (
    CLEAN_PEOPLE_SQL,
    clean_people,
    kept_by_cleaning,
)
from marquee.sources import tables


def row_count(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Raw and cleaned row counts, from one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("raw"),
                    F.count_if(kept_by_cleaning(config)).alias("cleaned"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("row_count")),
        F.struct(F.lit("cleaned").alias("stage"), F.col("cleaned").alias("row_count")))))


def null_audit(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Rows missing a required key, before and after cleaning, from one scan."""
    name_missing = F.col(config.name).isNull()
    dept_missing = F.col(config.department).isNull()
    kept = kept_by_cleaning(config)
    cleaned_dept_missing = F.nullif(F.col(config.department), F.lit("")).isNull()
    agg = df.agg(
        F.count_if(name_missing | dept_missing).alias("raw_either"),
        F.count_if(name_missing).alias("raw_name"),
        F.count_if(dept_missing).alias("raw_dept"),
        F.count_if(kept & (name_missing | cleaned_dept_missing)).alias("clean_either"),
        F.count_if(kept & name_missing).alias("clean_name"),
        F.count_if(kept & cleaned_dept_missing).alias("clean_dept"),
    )

    def stage(label: str, prefix: str):
        return F.struct(F.lit(label).alias("stage"),
                        F.col(f"{prefix}_either").alias("missing_either"),
                        F.col(f"{prefix}_name").alias("missing_name"),
                        F.col(f"{prefix}_dept").alias("missing_department"))

    return agg.select(F.inline(F.array(stage("raw", "raw"), stage("cleaned", "clean"))))


def distinct_labels(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    return cleaned.select(config.gender_label).distinct()


def dept_stats(cleaned: DataFrame, config: PeopleConfig = PEOPLE,
               by: tuple[str, ...] = ()) -> DataFrame:
    """Per department (and optional leading keys): rows, mean score, known scores."""
    keys = [*by, config.department]
    score = F.col(config.score)
    return (cleaned.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("person_count"),
                 F.avg(score).alias("avg_popularity"),
                 F.count(score).alias("popularity_count")))


def gender_distribution(cleaned: DataFrame, config: PeopleConfig = PEOPLE,
                        by: tuple[str, ...] = ()) -> DataFrame:
    return (cleaned.groupBy(*by, config.gender_label)
            .agg(F.count(F.lit(1)).alias("person_count")))


def ranking_order(df: DataFrame, config: PeopleConfig = PEOPLE, exclude: tuple[str, ...] = ()):
    """Score descending (NULL last, NaN first), name, original name (NULL first), then
    the remaining columns as tie-breakers so the cut is deterministic (maps have no order)."""
    head = [F.col(config.score).desc_nulls_last(),
            F.col(config.name).asc_nulls_first(),
            F.col(config.original_name).asc_nulls_first()]
    used = {config.score, config.name, config.original_name, *exclude}
    tail = [F.col(c).asc_nulls_first() for c, kind in df.dtypes if c not in used and not kind.startswith("map")]
    return head + tail


def top_k_by_group(cleaned: DataFrame, keys: list[str], k: int,
                   config: PeopleConfig = PEOPLE, rank_col: str = "row_number") -> DataFrame:
    """The first ``k`` rows of each group by the ranking order, numbered from 1."""
    order = ranking_order(cleaned, config, exclude=tuple(keys))
    window = Window.partitionBy(*keys).orderBy(*order)
    return (cleaned.withColumn(rank_col, F.row_number().over(window))
                   .where(F.col(rank_col) <= k))


def top3_by_dept(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    return top_k_by_group(cleaned, [config.department], config.top_k, config)


def ordered_reports(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Department and gender counts with an explicit position per report."""
    depts = (dept_stats(cleaned, config)
             .select(F.lit("dept_stats").alias("report"),
                     F.col(config.department).alias("group_key"), "person_count"))
    genders = (gender_distribution(cleaned, config)
               .select(F.lit("gender_distribution").alias("report"),
                       F.col(config.gender_label).alias("group_key"), "person_count"))
    window = Window.partitionBy("report").orderBy(F.desc("person_count"), F.asc("group_key"))
    return (depts.unionByName(genders)
            .withColumn("position", F.row_number().over(window))
            .select("report", "position", "group_key", "person_count"))


def top_departments(stats: DataFrame, n: int, config: PeopleConfig = PEOPLE,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` largest departments of a ``dept_stats`` result, with their position."""
    window = Window.partitionBy(*by).orderBy(F.desc("person_count"),
                                             F.asc(config.department))
    return (stats.withColumn("position", F.row_number().over(window))
                 .where(F.col("position") <= n)
                 .select(*by, "position", config.department, "person_count",
                         "avg_popularity"))


def report_totals(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum of rows and of known scores over a ``dept_stats`` result; 0 when empty."""
    return (stats.groupBy(*by)
            .agg(F.coalesce(F.sum("person_count"), F.lit(0)).cast("bigint").alias("total_rows"),
                 F.coalesce(F.sum("popularity_count"), F.lit(0)).cast("bigint")
                 .alias("total_popularity_count")))


def weighted_mean(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Overall mean rebuilt from group means weighted by their count of known scores.

    Equals the plain mean of all known scores; 0.0 when no score is known.
    """
    weighted = F.sum(F.coalesce(F.col("avg_popularity"), F.lit(0.0)) * F.col("popularity_count"))
    return (stats.groupBy(*by)
            .agg(F.coalesce(F.try_divide(weighted, F.sum("popularity_count").cast("double")),
                            F.lit(0.0)).alias("avg_popularity")))


def report_head(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``report_totals`` and ``weighted_mean`` of a ``dept_stats`` result in one aggregate."""
    weighted = F.sum(F.coalesce(F.col("avg_popularity"), F.lit(0.0)) * F.col("popularity_count"))
    known = F.sum("popularity_count")
    return (stats.groupBy(*by)
            .agg(F.coalesce(F.sum("person_count"), F.lit(0)).cast("bigint").alias("total_rows"),
                 F.coalesce(known, F.lit(0)).cast("bigint").alias("total_popularity_count"),
                 F.coalesce(F.try_divide(weighted, known.cast("double")), F.lit(0.0))
                 .alias("avg_popularity")))


def dept_tier_matrix(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    return cleaned.groupBy(config.department, config.tier).agg(F.count(F.lit(1)).alias("rows"))


def gender_by_department(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    return (cleaned.groupBy(config.department, config.gender_label)
            .agg(F.count(F.lit(1)).alias("rows")))


def dept_popularity_quantiles(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of valid scores per department.

    Rows are counted per distinct score first. Scores then fall into narrow ranges, whose
    totals say how many rows lie below each range, so running totals are needed only
    within a range and no task orders all scores of a large department.
    """
    dept = config.department
    score = F.col(config.score)
    step = F.floor(F.signum("_valid") * F.log2(1 + F.abs("_valid")) * 64)
    counts = (cleaned.select(dept, F.when(valid_score(score), score).alias("_valid"))
              .groupBy(dept, "_valid").agg(F.count("_valid").alias("_rows"))
              .withColumn("_range", F.coalesce(step, F.lit(0))))
    whole = Window.partitionBy(dept)
    ranges = (counts.groupBy(dept, "_range").agg(F.sum("_rows").alias("_in_range"))
              .withColumn("n", F.sum("_in_range").over(whole))
              .withColumn("_below", F.sum("_in_range").over(whole.orderBy("_range")) - F.col("_in_range")))
    within = Window.partitionBy(dept, "_range").orderBy("_valid")
    ranked = (counts.join(ranges, [dept, "_range"])
              .withColumn("_rank", F.col("_below") + F.sum("_rows").over(within)))

    def nearest_rank(percent: int):
        return F.min(F.when(F.col("_rank") * 100 >= F.col("n") * percent, F.col("_valid")))

    return ranked.groupBy(dept).agg(F.first("n").alias("n"), nearest_rank(50).alias("p50"),
                                    nearest_rank(90).alias("p90"), nearest_rank(99).alias("p99"))


def global_top_people(df: DataFrame, n: int = 100, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Persons with the highest valid score ever recorded; a top-n report."""
    score = F.col(config.score)
    best = (df.where(valid_score(score))
              .groupBy("person_id").agg(F.max(score).alias("max_popularity")))
    top = best.orderBy(F.desc("max_popularity"), F.asc("person_id")).limit(n)
    window = Window.orderBy(F.desc("max_popularity"), F.asc("person_id"))
    return top.select(F.row_number().over(window).alias("rank"), "person_id", "max_popularity")



# ---- runs over the feed tables -------------------------------------------------------

def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_people(tables.person_updates(spark, root))


def run_row_count(spark: SparkSession, root: str) -> DataFrame:
    return row_count(tables.person_updates(spark, root))


def run_null_audit(spark: SparkSession, root: str) -> DataFrame:
    return null_audit(tables.person_updates(spark, root))


def run_distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return distinct_labels(_cleaned(spark, root))


def run_dept_stats(spark: SparkSession, root: str) -> DataFrame:
    return dept_stats(_cleaned(spark, root)).orderBy(F.desc("person_count"),
                                                     F.asc("known_for_department"))


def run_gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    return gender_distribution(_cleaned(spark, root))


def run_top3_by_dept(spark: SparkSession, root: str) -> DataFrame:
    return top3_by_dept(_cleaned(spark, root))


def run_ordered_reports(spark: SparkSession, root: str) -> DataFrame:
    return ordered_reports(_cleaned(spark, root))


def run_top5_departments(spark: SparkSession, root: str) -> DataFrame:
    return top_departments(dept_stats(_cleaned(spark, root)), PEOPLE.top_n)


def run_report_totals(spark: SparkSession, root: str) -> DataFrame:
    return report_totals(dept_stats(_cleaned(spark, root)))


def run_weighted_mean(spark: SparkSession, root: str) -> DataFrame:
    return weighted_mean(dept_stats(_cleaned(spark, root)))


def run_dept_tier_matrix(spark: SparkSession, root: str) -> DataFrame:
    return dept_tier_matrix(_cleaned(spark, root))


def run_gender_by_department(spark: SparkSession, root: str) -> DataFrame:
    return gender_by_department(_cleaned(spark, root))


def run_dept_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dept_popularity_quantiles(_cleaned(spark, root))


def run_global_top_people(spark: SparkSession, root: str) -> DataFrame:
    return global_top_people(tables.person_updates(spark, root))


# ---- the same results in DuckDB SQL, checked by the tests -------------------------

ROW_COUNT_SQL = f"""
SELECT 'raw' AS stage, COUNT(*) AS row_count FROM person_updates
UNION ALL SELECT 'cleaned', COUNT(*) FROM ({CLEAN_PEOPLE_SQL})
"""

NULL_AUDIT_SQL = f"""
SELECT 'raw' AS stage,
       COUNT(*) FILTER (WHERE name IS NULL OR known_for_department IS NULL) AS missing_either,
       COUNT(*) FILTER (WHERE name IS NULL) AS missing_name,
       COUNT(*) FILTER (WHERE known_for_department IS NULL) AS missing_department
FROM person_updates
UNION ALL
SELECT 'cleaned',
       COUNT(*) FILTER (WHERE name IS NULL OR known_for_department IS NULL),
       COUNT(*) FILTER (WHERE name IS NULL),
       COUNT(*) FILTER (WHERE known_for_department IS NULL)
FROM ({CLEAN_PEOPLE_SQL})
"""

DISTINCT_LABELS_SQL = f"SELECT DISTINCT gender_label FROM ({CLEAN_PEOPLE_SQL})"

DEPT_STATS_SQL = f"""
SELECT known_for_department, COUNT(*) AS person_count, AVG(popularity) AS avg_popularity,
       COUNT(popularity) AS popularity_count
FROM ({CLEAN_PEOPLE_SQL}) GROUP BY known_for_department
"""

GENDER_DISTRIBUTION_SQL = f"""
SELECT gender_label, COUNT(*) AS person_count FROM ({CLEAN_PEOPLE_SQL}) GROUP BY gender_label
"""

TOP3_BY_DEPT_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (
      PARTITION BY known_for_department
      ORDER BY popularity DESC NULLS LAST, name ASC NULLS FIRST, original_name ASC NULLS FIRST,
               person_id NULLS FIRST, gender NULLS FIRST, export_date NULLS FIRST,
               updated_at NULLS FIRST, received_at NULLS FIRST, batch_id NULLS FIRST,
               line_no NULLS FIRST, gender_label NULLS FIRST, popularity_tier NULLS FIRST
  ) AS INTEGER) AS row_number
  FROM ({CLEAN_PEOPLE_SQL})
) WHERE row_number <= 3
"""

ORDERED_REPORTS_SQL = f"""
WITH c AS ({CLEAN_PEOPLE_SQL}),
r AS (
  SELECT 'dept_stats' AS report, known_for_department AS group_key, COUNT(*) AS person_count
  FROM c GROUP BY known_for_department
  UNION ALL
  SELECT 'gender_distribution', gender_label, COUNT(*) FROM c GROUP BY gender_label
)
SELECT report, CAST(ROW_NUMBER() OVER (PARTITION BY report
                    ORDER BY person_count DESC, group_key ASC) AS INTEGER) AS position,
       group_key, person_count
FROM r
"""

TOP5_DEPARTMENTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY person_count DESC, known_for_department) AS INTEGER)
           AS position,
         known_for_department, person_count, avg_popularity
  FROM ({DEPT_STATS_SQL})
) WHERE position <= 5
"""

REPORT_TOTALS_SQL = f"""
SELECT CAST(COALESCE(SUM(person_count), 0) AS BIGINT) AS total_rows,
       CAST(COALESCE(SUM(popularity_count), 0) AS BIGINT) AS total_popularity_count
FROM ({DEPT_STATS_SQL})
"""

WEIGHTED_MEAN_SQL = f"""
SELECT CASE WHEN COALESCE(SUM(popularity_count), 0) = 0 THEN 0.0
            ELSE SUM(COALESCE(avg_popularity, 0) * popularity_count) / SUM(popularity_count)
       END AS avg_popularity
FROM ({DEPT_STATS_SQL})
"""

DEPT_TIER_MATRIX_SQL = f"""
SELECT known_for_department, popularity_tier, COUNT(*) AS rows
FROM ({CLEAN_PEOPLE_SQL}) GROUP BY ALL
"""

GENDER_BY_DEPARTMENT_SQL = f"""
SELECT known_for_department, gender_label, COUNT(*) AS rows
FROM ({CLEAN_PEOPLE_SQL}) GROUP BY ALL
"""

DEPT_POPULARITY_QUANTILES_SQL = f"""
WITH c AS (SELECT known_for_department,
                  CASE WHEN popularity IS NOT NULL AND NOT isnan(popularity)
                       THEN popularity END AS v
           FROM ({CLEAN_PEOPLE_SQL})),
r AS (SELECT known_for_department, v,
             ROW_NUMBER() OVER (PARTITION BY known_for_department ORDER BY v) AS rn,
             COUNT(v) OVER (PARTITION BY known_for_department) AS n
      FROM c WHERE v IS NOT NULL)
SELECT d.known_for_department, COALESCE(MAX(r.n), 0) AS n,
       MAX(r.v) FILTER (WHERE r.rn = CEIL(CAST(0.5 AS DECIMAL(6,4)) * r.n)) AS p50,
       MAX(r.v) FILTER (WHERE r.rn = CEIL(CAST(0.9 AS DECIMAL(6,4)) * r.n)) AS p90,
       MAX(r.v) FILTER (WHERE r.rn = CEIL(CAST(0.99 AS DECIMAL(6,4)) * r.n)) AS p99
FROM (SELECT DISTINCT known_for_department FROM c) d
LEFT JOIN r ON r.known_for_department = d.known_for_department
GROUP BY d.known_for_department
"""

GLOBAL_TOP_PEOPLE_SQL = """
WITH best AS (
  SELECT person_id, MAX(popularity) AS max_popularity FROM person_updates
  WHERE popularity IS NOT NULL AND NOT isnan(popularity) GROUP BY person_id
)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY max_popularity DESC, person_id) AS INTEGER) AS rank,
         person_id, max_popularity FROM best
) WHERE rank <= 100
"""
