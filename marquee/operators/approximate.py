"""Sketch-based answers with stated error bounds.

Each estimate is a mergeable aggregate (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles), so partial sketches are built in every scan
task and only sketches cross the shuffle, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import PEOPLE, PeopleConfig
from marquee.functions.labels import valid_score
from marquee.operators.cleaning import clean_people
from marquee.sources import tables

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well
# inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_people_by_dept(cleaned: DataFrame, config: PeopleConfig = PEOPLE,
                                   rsd: float = DISTINCT_RSD) -> DataFrame:
    est = F.approx_count_distinct("person_id", rsd)
    return (cleaned.groupBy(config.department)
            .agg(F.greatest(est, F.lit(1)).cast("bigint").alias("est_people")))


def approx_popularity_quantiles(cleaned: DataFrame, config: PeopleConfig = PEOPLE,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid scores per department.

    Every returned value is one of the group's scores; its rank is within
    ``n / accuracy`` of the requested one. ``n`` is exact.
    """
    score = F.col(config.score)
    valid = F.when(valid_score(score), score)
    qs = F.percentile_approx(valid, list(QUANTILES), accuracy)
    agg = (cleaned.groupBy(config.department)
           .agg(F.count(valid).alias("n"), qs.alias("_q")))
    return agg.select(config.department, "n",
                      *[F.col("_q")[i].alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


def approx_frequent_people(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Persons holding at least ``share`` of all rows, with their row counts.

    Counts come from one keyed aggregate (partial counts per task, so the hottest
    person costs one row per task in the shuffle); the table's row count is a single
    number taken first. The counts are exact, which satisfies any error bound.
    """
    total = df.agg(F.count(F.lit(1))).first()[0]
    per_person = df.groupBy("person_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return per_person.where(F.col("est_rows") >= F.lit(total * share))


def run_approx_distinct_people_by_dept(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_people_by_dept(clean_people(tables.person_updates(spark, root)))


def run_approx_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_popularity_quantiles(clean_people(tables.person_updates(spark, root)))


def run_approx_frequent_people(spark: SparkSession, root: str) -> DataFrame:
    return approx_frequent_people(tables.person_updates(spark, root))
