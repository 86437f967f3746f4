"""Trends over export dates: department shares, tier histories and file outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.functions.labels import popularity_tier, valid_score
from marquee.operators.cleaning import CLEAN_PEOPLE_SQL, clean_people, kept_by_cleaning
from marquee.operators.feed import DAILY_MEANS_SQL, daily_means
from marquee.operators.quality import missing_columns
from marquee.sources import csv_text, tables


def dept_share_trend(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Per export date and department: cleaned rows, share of the date's cleaned rows,
    and the change of that share against the department's previous date with rows."""
    dept = config.department
    counts = cleaned.groupBy("export_date", dept).agg(F.count(F.lit(1)).alias("rows"))
    day_total = F.sum("rows").over(Window.partitionBy("export_date"))
    shared = counts.withColumn("share", F.col("rows") / day_total)
    prev = Window.partitionBy(dept).orderBy("export_date")
    return shared.select("export_date", dept, "rows", "share",
                         (F.col("share") - F.lag("share").over(prev)).alias("share_change"))


def person_tier_history(daily: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Versions of each person's daily popularity tier: runs of equal tiers over the
    person's consecutive days with data, with the first day of each run and of the next."""
    tiered = daily.withColumn("tier", popularity_tier(F.col("avg_popularity"), config))
    w = Window.partitionBy("person_id").orderBy("export_date")
    starts = (tiered.withColumn("_prev", F.lag("tier").over(w))
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("tier"))))
    return (starts.withColumn("version", F.row_number().over(w))
            .withColumn("valid_to", F.lead("export_date").over(w))
            .select("person_id", "version", "tier", F.col("export_date").alias("valid_from"),
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def file_outcomes_by_date(files: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Per export date: delivered files, files passing both gates, files stopped by the
    row gate, and files whose header lacks a required column."""
    outline = csv_text.file_outline(files, keep=("file_id", "export_date"))
    row_ok = F.col("data_records") > config.min_rows
    header_ok = missing_columns(F.col("header"), config.required_columns) == ""
    return (outline.groupBy("export_date")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(row_ok & header_ok).alias("passed"),
                 F.count_if(~row_ok).alias("failed_row_gate"),
                 F.count_if(~header_ok).alias("missing_columns")))


def report_drift(df: DataFrame, max_share: float = 0.25, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Each export date's totals beside those of the date before it, with the departments
    whose mean score moved by more than ``max_share`` of its earlier value.

    The feed is reduced to sums per date and department in one aggregate. From there on
    there is one row per calendar date, so the comparison over all dates stays small.
    Departments without a finite mean on both dates are never listed.
    """
    kept, score = kept_by_cleaning(config), F.col(config.score)
    sums = (df.groupBy("export_date", F.when(kept, F.col(config.department)).alias("_dept"))
            .agg(F.count_if(kept).alias("_rows"), F.sum(F.when(kept, score)).alias("_sum"),
                 F.count(F.when(kept, score)).alias("_known")))
    mean = F.struct("_dept", F.try_divide("_sum", "_known").alias("mean"))
    days = sums.groupBy("export_date").agg(
        F.sum("_rows").alias("cleaned_rows"),
        F.coalesce(F.try_divide(F.sum("_sum"), F.sum("_known")), F.lit(0.0)).alias("avg_popularity"),
        F.map_from_entries(F.collect_list(F.when(F.col("_dept").isNotNull(), mean))).alias("_means"))
    before = F.lag(F.struct("export_date", "cleaned_rows", "avg_popularity", "_means")).over(
        Window.orderBy("export_date"))

    def finite(x: Column) -> Column:
        return valid_score(x) & (F.abs(x) < float("inf"))

    def moved(dept: Column) -> Column:
        now, then = F.try_element_at("_means", dept), F.try_element_at("_prev._means", dept)
        return finite(now) & finite(then) & (F.abs(now - then) > max_share * F.abs(then))

    return days.withColumn("_prev", before).select(
        "export_date", F.col("_prev.export_date").alias("prev_export_date"),
        "cleaned_rows", F.col("_prev.cleaned_rows").alias("prev_cleaned_rows"),
        "avg_popularity", F.col("_prev.avg_popularity").alias("prev_avg_popularity"),
        F.array_sort(F.filter(F.map_keys("_means"), moved)).alias("drifted_departments"))


def report_restatement(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Department report of each export date as a run at the end of that day (UTC) saw it,
    beside the report over all rows that have arrived since."""
    day_end = (F.unix_date("export_date").cast("bigint") + 1) * 86_400_000_000
    published = F.unix_micros("received_at") < day_end
    score = F.col(config.score)
    return cleaned.groupBy("export_date", config.department).agg(
        F.count_if(published).alias("published_count"), F.count(F.lit(1)).alias("person_count"),
        F.avg(F.when(published, score)).alias("published_avg_popularity"),
        F.avg(score).alias("avg_popularity"))


def run_report_drift(spark: SparkSession, root: str) -> DataFrame:
    return report_drift(tables.person_updates(spark, root))


def run_report_restatement(spark: SparkSession, root: str) -> DataFrame:
    return report_restatement(clean_people(tables.person_updates(spark, root)))


def run_dept_share_trend(spark: SparkSession, root: str) -> DataFrame:
    return dept_share_trend(clean_people(tables.person_updates(spark, root)))


def run_person_tier_history(spark: SparkSession, root: str) -> DataFrame:
    return person_tier_history(daily_means(tables.person_updates(spark, root)))


def run_file_outcomes_by_date(spark: SparkSession, root: str) -> DataFrame:
    return file_outcomes_by_date(tables.export_files(spark, root))


DEPT_SHARE_TREND_SQL = f"""
WITH c AS (SELECT export_date, known_for_department, COUNT(*) AS rows
           FROM ({CLEAN_PEOPLE_SQL}) GROUP BY ALL),
s AS (SELECT *, rows / SUM(rows) OVER (PARTITION BY export_date) AS share FROM c)
SELECT export_date, known_for_department, rows, share,
       share - LAG(share) OVER (PARTITION BY known_for_department ORDER BY export_date)
         AS share_change
FROM s
"""

PERSON_TIER_HISTORY_SQL = f"""
WITH t AS (
  SELECT person_id, export_date,
         CASE WHEN avg_popularity >= 40 THEN 'A-list' WHEN avg_popularity >= 20 THEN 'B-list'
              WHEN avg_popularity >= 10 THEN 'C-list' ELSE 'Unknown' END AS tier
  FROM ({DAILY_MEANS_SQL})
), s AS (
  SELECT * FROM (
    SELECT *, LAG(tier) OVER (PARTITION BY person_id ORDER BY export_date) AS prev FROM t
  ) WHERE prev IS NULL OR prev <> tier
)
SELECT person_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, tier,
       export_date AS valid_from, LEAD(export_date) OVER w AS valid_to,
       LEAD(export_date) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY person_id ORDER BY export_date)
"""

REPORT_RESTATEMENT_SQL = f"""
SELECT export_date, known_for_department,
       COUNT(*) FILTER (WHERE received_at < export_date + INTERVAL 1 DAY) AS published_count,
       COUNT(*) AS person_count,
       AVG(popularity) FILTER (WHERE received_at < export_date + INTERVAL 1 DAY)
         AS published_avg_popularity,
       AVG(popularity) AS avg_popularity
FROM ({CLEAN_PEOPLE_SQL}) GROUP BY ALL
"""

REPORT_DRIFT_SQL = f"""
WITH c AS ({CLEAN_PEOPLE_SQL}),
dates AS (
  SELECT d.export_date, COUNT(c.export_date) AS cleaned_rows,
         COALESCE(AVG(c.popularity), 0.0) AS avg_popularity
  FROM (SELECT DISTINCT export_date FROM person_updates) d LEFT JOIN c USING (export_date)
  GROUP BY d.export_date
), seq AS (
  SELECT *, LAG(export_date) OVER w AS prev_export_date, LAG(cleaned_rows) OVER w AS prev_cleaned_rows,
         LAG(avg_popularity) OVER w AS prev_avg_popularity
  FROM dates WINDOW w AS (ORDER BY export_date)
), m AS (
  SELECT export_date, known_for_department AS dept, AVG(popularity) AS mean
  FROM c GROUP BY ALL HAVING isfinite(AVG(popularity))
), moved AS (
  SELECT seq.export_date, list(a.dept ORDER BY a.dept) AS depts
  FROM seq JOIN m a ON a.export_date = seq.export_date
  JOIN m b ON b.export_date = seq.prev_export_date AND b.dept = a.dept
  WHERE abs(a.mean - b.mean) > 0.25 * abs(b.mean) GROUP BY seq.export_date
)
SELECT seq.export_date, prev_export_date, cleaned_rows, prev_cleaned_rows, avg_popularity,
       prev_avg_popularity, COALESCE(depts, []) AS drifted_departments
FROM seq LEFT JOIN moved ON moved.export_date = seq.export_date
"""
