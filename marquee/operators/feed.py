"""Operators over the update feed: redelivery removal, current records, department
history, per-person daily popularity and its changes, and arrival audits.

The feed is skewed: one trending person holds about a tenth of all rows. Per-person
results are therefore built from aggregates with a map-side partial step (which
collapse the hot person inside every scan task) or, where a row-ordered scan per
person is unavoidable, from time buckets that split a hot person's timeline into many
tasks before the per-person pass (see ``person_dept_history``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.functions.labels import popularity_tier, valid_score
from marquee.operators.analytics import dept_stats, gender_distribution, top_k_by_group
from marquee.operators.cleaning import CLEAN_PEOPLE_SQL, clean_people, kept_by_cleaning
from marquee.operators.joins import broadcast_if_small, materialize
from marquee.operators.quality import status_text
from marquee.sources import tables

RECORD_KEY = ("batch_id", "line_no")
# Order of records of one person: event time, then arrival, then delivery position.
EVENT_ORDER = ("updated_at", "received_at", "batch_id", "line_no")
SNAPSHOT_COLUMNS = ("person_id", "name", "gender", "known_for_department", "original_name",
                    "popularity", "updated_at", "received_at")


def dedupe_redelivered_rows(df: DataFrame) -> DataFrame:
    """One row per delivered record; ``df`` holds its key ``(batch_id, line_no)``.

    Copies are equal in every column, so distinct rows are distinct records.
    """
    return df.distinct()


def _order_key(df_cols=EVENT_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in df_cols])


# ---- current record per person ---------------------------------------------------------

def latest_records(rows: DataFrame, columns: tuple[str, ...] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Newest record per person by ``EVENT_ORDER``; order of arrival does not matter.

    One aggregate keyed by person: the partial step runs in every scan task, so the
    hot person is reduced to one candidate per task before the shuffle.
    """
    values = [c for c in columns if c != "person_id"]
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), _order_key())
    return (rows.groupBy("person_id").agg(winner.alias("_w"))
            .select("person_id", *[F.col(f"_w.{c}").alias(c) for c in values]))


def upsert_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw updates into a current table keyed by ``person_id``.

    A stored record is replaced only by a newer one (by ``EVENT_ORDER``); a late row
    with an older event time never wins, and merging the same batch again changes
    nothing.
    """
    incoming = batch.select(*SNAPSHOT_COLUMNS, *[c for c in ("batch_id", "line_no")])
    stored = current.select(*SNAPSHOT_COLUMNS, "batch_id", "line_no")
    merged = latest_records(stored.unionByName(incoming),
                            columns=(*SNAPSHOT_COLUMNS, "batch_id", "line_no"))
    return merged


# ---- department history ----------------------------------------------------------------

def hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys holding more than ``min_rows`` rows, as ``(key, _hot)``.

    At most ``rows / min_rows`` keys can qualify, which bounds the result; it is
    broadcast only after that bound is checked by a count.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = materialize(counts.where(F.col("_n") > min_rows).select(key, F.lit(True).alias("_hot")))
    return broadcast_if_small(hot)


def person_dept_history(df: DataFrame, hot_rows: int = 200_000,
                        bucket_seconds: int = 60) -> DataFrame:
    """Versions of each person's department with validity intervals (type-2 history).

    Runs of equal consecutive departments (by ``EVENT_ORDER``) form versions. The run
    starts are found in two passes so no task ever orders a hot person's whole
    timeline: first within time buckets (one bucket per person, except that persons
    with more than ``hot_rows`` rows get ``bucket_seconds``-long buckets), then over
    the few bucket-level run starts per person.
    """
    dept = "known_for_department"
    with_dept = df.where(F.col(dept).isNotNull() & (F.col(dept) != ""))
    rows = dedupe_redelivered_rows(with_dept.select("person_id", dept, *EVENT_ORDER))
    # Hot persons are found from raw rows: the split only balances work, so counting
    # redelivered copies too is harmless, and it spares a second deduplication shuffle.
    hot = hot_keys(with_dept.select("person_id"), "person_id", hot_rows)
    micros = F.unix_micros(F.col("updated_at"))
    bucket = F.when(F.col("_hot"), F.floor(micros / (bucket_seconds * 1_000_000))) \
              .otherwise(F.lit(0)).cast("bigint")
    bucketed = rows.join(hot, "person_id", "left").withColumn("_bucket", bucket)

    order = [F.col(c).asc() for c in EVENT_ORDER]
    in_bucket = Window.partitionBy("person_id", "_bucket").orderBy(*order)
    starts = (bucketed.withColumn("_prev", F.lag(dept).over(in_bucket))
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(dept)))
              .select("person_id", dept, *EVENT_ORDER))

    person = Window.partitionBy("person_id").orderBy(*order)
    versions = (starts.withColumn("_prev", F.lag(dept).over(person))
                .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(dept))))
    ordered = Window.partitionBy("person_id").orderBy(*order)
    return (versions
            .withColumn("version", F.row_number().over(ordered))
            .withColumn("valid_to", F.lead("updated_at").over(ordered))
            .select("person_id", "version", dept,
                    F.col("updated_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


# ---- daily popularity per person -------------------------------------------------------

def person_daily_popularity(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Per person and export date: distinct updates, mean, max and last valid score."""
    score = F.col(config.score)
    valid = valid_score(score)
    rows = dedupe_redelivered_rows(df.select("person_id", "export_date", config.score, *EVENT_ORDER))
    return (rows.groupBy("person_id", "export_date")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.avg(F.when(valid, score)).alias("avg_popularity"),
                 F.max(F.when(valid, score)).alias("max_popularity"),
                 F.max_by(F.when(valid, score), F.when(valid, _order_key()))
                 .alias("last_popularity")))


def daily_means(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """``(person_id, export_date, avg_popularity)`` for days with a valid score."""
    return (person_daily_popularity(df, config)
            .where(F.col("avg_popularity").isNotNull())
            .select("person_id", "export_date", "avg_popularity"))


def popularity_day_change(daily: DataFrame) -> DataFrame:
    """Change of each person's daily mean against their previous day with data.

    ``daily`` has one row per person and date, so a person's window holds at most one
    row per calendar day.
    """
    w = Window.partitionBy("person_id").orderBy("export_date")
    return (daily.withColumn("prev_export_date", F.lag("export_date").over(w))
            .withColumn("prev_avg_popularity", F.lag("avg_popularity").over(w))
            .where(F.col("prev_export_date").isNotNull())
            .select("person_id", "export_date", "prev_export_date", "avg_popularity",
                    "prev_avg_popularity",
                    (F.col("avg_popularity") - F.col("prev_avg_popularity")).alias("change")))


def top_movers_daily(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest rises per export date (a per-date top-n report)."""
    w = Window.partitionBy("export_date").orderBy(F.desc("change"), F.asc("person_id"))
    return (changes.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("export_date", "rank", "person_id", "change"))


def rolling_mean(daily: DataFrame, days: int = 7) -> DataFrame:
    """Mean of a person's daily means over the calendar range ``d - days + 1 .. d``."""
    day = F.unix_date(F.col("export_date"))
    w = (Window.partitionBy("person_id").orderBy(day)
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("person_id", "export_date",
                        F.avg("avg_popularity").over(w).alias("avg_7d"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"))


def tier_transitions(daily: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Counts of tier moves between consecutive days with data of each person."""
    w = Window.partitionBy("person_id").orderBy("export_date")
    tiered = daily.withColumn("_tier", popularity_tier(F.col("avg_popularity"), config))
    pairs = (tiered.withColumn("from_tier", F.lag("_tier").over(w))
             .where(F.col("from_tier").isNotNull()))
    return (pairs.groupBy("from_tier", F.col("_tier").alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("transitions")))


# ---- arrival audit and per-date reports -------------------------------------------------

def late_row_audit(df: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per export date: rows, rows arriving more than ``lateness_seconds`` after their
    event time, and the longest delay in whole seconds (rounded down)."""
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("updated_at"))
    return (df.groupBy("export_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > lateness_seconds * 1_000_000).alias("late_rows"),
                 F.max(delay).alias("_max")))\
        .select("export_date", "rows", "late_rows",
                F.floor(F.col("_max") / F.lit(1_000_000)).cast("bigint")
                .alias("max_delay_seconds"))


def daily_quality_status(df: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    """Per export date: cleaned rows, their mean score, and the quality branch and message.

    One aggregate over the raw rows with the cleaning rule as a condition, so dates
    whose rows are all rejected still appear (with 0 rows).
    """
    kept = kept_by_cleaning(config)
    score = F.col(config.score)
    agg = (df.groupBy("export_date")
           .agg(F.count_if(kept).alias("cleaned_rows"),
                F.avg(F.when(kept, score)).alias("_avg")))
    branch = F.when(F.col("cleaned_rows") > config.quality_threshold,
                    F.lit(config.success_branch)).otherwise(F.lit(config.warning_branch))
    return agg.select("export_date", "cleaned_rows",
                      F.coalesce("_avg", F.lit(0.0)).alias("avg_popularity"),
                      branch.alias("branch"),
                      status_text(branch, F.col("cleaned_rows"), config).alias("message"))


def distinct_people_by_dept_day(cleaned: DataFrame, config: PeopleConfig = PEOPLE) -> DataFrame:
    return (cleaned.groupBy("export_date", config.department)
            .agg(F.count_distinct("person_id").alias("people")))


# ---- runs over the feed tables -------------------------------------------------------

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return tables.person_updates(spark, root)


def run_dedupe_redelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_redelivered_rows(_feed(spark, root))


def run_person_dept_history(spark: SparkSession, root: str) -> DataFrame:
    return person_dept_history(_feed(spark, root))


def run_person_daily_popularity(spark: SparkSession, root: str) -> DataFrame:
    return person_daily_popularity(_feed(spark, root))


def run_popularity_day_change(spark: SparkSession, root: str) -> DataFrame:
    return popularity_day_change(daily_means(_feed(spark, root)))


def run_top_movers_daily(spark: SparkSession, root: str) -> DataFrame:
    return top_movers_daily(popularity_day_change(daily_means(_feed(spark, root))))


def run_rolling_7day_popularity(spark: SparkSession, root: str) -> DataFrame:
    return rolling_mean(daily_means(_feed(spark, root)))


def run_tier_transitions(spark: SparkSession, root: str) -> DataFrame:
    return tier_transitions(daily_means(_feed(spark, root)))


def run_late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return late_row_audit(_feed(spark, root))


def run_daily_quality_status(spark: SparkSession, root: str) -> DataFrame:
    return daily_quality_status(_feed(spark, root))


# ---- the same results in DuckDB SQL, checked by the tests -------------------------

DEDUPED_SQL = """
SELECT * FROM person_updates
QUALIFY ROW_NUMBER() OVER (PARTITION BY batch_id, line_no ORDER BY batch_id) = 1
"""

DEDUPE_REDELIVERED_ROWS_SQL = DEDUPED_SQL

LATEST_PERSON_SNAPSHOT_SQL = """
SELECT person_id, name, gender, known_for_department, original_name, popularity,
       updated_at, received_at
FROM person_updates
QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id
        ORDER BY updated_at DESC, received_at DESC, batch_id DESC, line_no DESC) = 1
"""

PERSON_DEPT_HISTORY_SQL = f"""
WITH r AS (
  SELECT person_id, known_for_department, updated_at, received_at, batch_id, line_no,
         LAG(known_for_department) OVER (PARTITION BY person_id
             ORDER BY updated_at, received_at, batch_id, line_no) AS prev
  FROM ({DEDUPED_SQL})
  WHERE known_for_department IS NOT NULL AND known_for_department <> ''
), s AS (
  SELECT * FROM r WHERE prev IS NULL OR prev <> known_for_department
)
SELECT person_id,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS version,
       known_for_department, updated_at AS valid_from,
       LEAD(updated_at) OVER w AS valid_to,
       LEAD(updated_at) OVER w IS NULL AS is_current
FROM s
WINDOW w AS (PARTITION BY person_id ORDER BY updated_at, received_at, batch_id, line_no)
"""

PERSON_DAILY_POPULARITY_SQL = f"""
WITH d AS (
  SELECT *, CASE WHEN popularity IS NOT NULL AND NOT isnan(popularity) THEN popularity END AS v
  FROM ({DEDUPED_SQL})
)
SELECT person_id, export_date, COUNT(*) AS updates, AVG(v) AS avg_popularity,
       MAX(v) AS max_popularity,
       arg_max(v, (updated_at, received_at, batch_id, line_no))
         FILTER (WHERE v IS NOT NULL) AS last_popularity
FROM d GROUP BY person_id, export_date
"""

DAILY_MEANS_SQL = f"""
SELECT person_id, export_date, avg_popularity FROM ({PERSON_DAILY_POPULARITY_SQL})
WHERE avg_popularity IS NOT NULL
"""

POPULARITY_DAY_CHANGE_SQL = f"""
SELECT * FROM (
  SELECT person_id, export_date,
         LAG(export_date) OVER w AS prev_export_date, avg_popularity,
         LAG(avg_popularity) OVER w AS prev_avg_popularity,
         avg_popularity - LAG(avg_popularity) OVER w AS change
  FROM ({DAILY_MEANS_SQL}) WINDOW w AS (PARTITION BY person_id ORDER BY export_date)
) WHERE prev_export_date IS NOT NULL
"""

TOP_MOVERS_DAILY_SQL = f"""
SELECT export_date, rank, person_id, change FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY export_date
                                    ORDER BY change DESC, person_id) AS INTEGER) AS rank
  FROM ({POPULARITY_DAY_CHANGE_SQL})
) WHERE rank <= 10
"""

ROLLING_7DAY_POPULARITY_SQL = f"""
SELECT a.person_id, a.export_date, AVG(b.avg_popularity) AS avg_7d,
       CAST(COUNT(*) AS INTEGER) AS days_with_data
FROM ({DAILY_MEANS_SQL}) a JOIN ({DAILY_MEANS_SQL}) b
  ON a.person_id = b.person_id AND b.export_date BETWEEN a.export_date - 6 AND a.export_date
GROUP BY a.person_id, a.export_date
"""

TIER_TRANSITIONS_SQL = f"""
WITH t AS (
  SELECT person_id, export_date,
         CASE WHEN avg_popularity >= 40 THEN 'A-list' WHEN avg_popularity >= 20 THEN 'B-list'
              WHEN avg_popularity >= 10 THEN 'C-list' ELSE 'Unknown' END AS tier
  FROM ({DAILY_MEANS_SQL})
), p AS (
  SELECT LAG(tier) OVER (PARTITION BY person_id ORDER BY export_date) AS from_tier,
         tier AS to_tier FROM t
)
SELECT from_tier, to_tier, COUNT(*) AS transitions FROM p
WHERE from_tier IS NOT NULL GROUP BY ALL
"""

LATE_ROW_AUDIT_SQL = """
SELECT export_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(updated_at) > 3600000000)
         AS late_rows,
       CAST(FLOOR(MAX(epoch_us(received_at) - epoch_us(updated_at)) / 1000000) AS BIGINT)
         AS max_delay_seconds
FROM person_updates GROUP BY export_date
"""

DAILY_QUALITY_STATUS_SQL = """
WITH k AS (
  SELECT export_date,
         COUNT(*) FILTER (WHERE name IS NOT NULL AND NULLIF(known_for_department, '') IS NOT NULL)
           AS cleaned_rows,
         AVG(popularity) FILTER (WHERE name IS NOT NULL
                                 AND NULLIF(known_for_department, '') IS NOT NULL) AS a
  FROM person_updates GROUP BY export_date
)
SELECT export_date, cleaned_rows, COALESCE(a, 0.0) AS avg_popularity,
       CASE WHEN cleaned_rows > 100 THEN 'notify_success' ELSE 'notify_warning' END AS branch,
       CASE WHEN cleaned_rows > 100
            THEN 'Pipeline finished successfully: ' || cleaned_rows || ' rows processed'
            ELSE 'WARNING: fewer rows than expected — ' || cleaned_rows END AS message
FROM k
"""


def run_daily_dept_stats(spark: SparkSession, root: str) -> DataFrame:
    stats = dept_stats(clean_people(_feed(spark, root)), by=("export_date",))
    return stats.select("export_date", "known_for_department", "person_count",
                        "avg_popularity", "popularity_count")


def run_daily_gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    return gender_distribution(clean_people(_feed(spark, root)), by=("export_date",))


def run_daily_top3_by_dept(spark: SparkSession, root: str) -> DataFrame:
    ranked = top_k_by_group(clean_people(_feed(spark, root)),
                            ["export_date", "known_for_department"], PEOPLE.top_k)
    return ranked.select("export_date", "known_for_department", "row_number", "person_id",
                         "name", "original_name", "popularity")


def run_distinct_people_by_dept_day(spark: SparkSession, root: str) -> DataFrame:
    return distinct_people_by_dept_day(clean_people(_feed(spark, root)))


DAILY_DEPT_STATS_SQL = f"""
SELECT export_date, known_for_department, COUNT(*) AS person_count,
       AVG(popularity) AS avg_popularity, COUNT(popularity) AS popularity_count
FROM ({CLEAN_PEOPLE_SQL}) GROUP BY export_date, known_for_department
"""

DAILY_GENDER_DISTRIBUTION_SQL = f"""
SELECT export_date, gender_label, COUNT(*) AS person_count
FROM ({CLEAN_PEOPLE_SQL}) GROUP BY export_date, gender_label
"""

DAILY_TOP3_BY_DEPT_SQL = f"""
SELECT export_date, known_for_department, row_number, person_id, name, original_name,
       popularity
FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (
      PARTITION BY export_date, known_for_department
      ORDER BY popularity DESC NULLS LAST, name ASC NULLS FIRST, original_name ASC NULLS FIRST,
               person_id NULLS FIRST, gender NULLS FIRST, updated_at NULLS FIRST,
               received_at NULLS FIRST, batch_id NULLS FIRST, line_no NULLS FIRST
  ) AS INTEGER) AS row_number
  FROM ({CLEAN_PEOPLE_SQL})
) WHERE row_number <= 3
"""

DISTINCT_PEOPLE_BY_DEPT_DAY_SQL = f"""
SELECT export_date, known_for_department, COUNT(DISTINCT person_id) AS people
FROM ({CLEAN_PEOPLE_SQL}) GROUP BY export_date, known_for_department
"""
