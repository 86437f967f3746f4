"""What was true of a person when a score was given, and when scores moved to another level."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.labels import valid_score
from marquee.operators.feed import (
    DEDUPED_SQL,
    EVENT_ORDER,
    PERSON_DEPT_HISTORY_SQL,
    daily_means,
    dedupe_redelivered_rows,
    person_dept_history,
)
from marquee.operators.joins import materialize
from marquee.sources import tables


def department_at_score_time(feed: DataFrame) -> DataFrame:
    """Each delivered score with the department its person had then, by ``person_dept_history``.

    Scores and department versions are put in order within each person's day, and the last version of earlier
    days is carried over, so a person with very many updates is spread over their days.
    """
    day = F.to_date("updated_at")
    versions = materialize(person_dept_history(feed).select(
        "person_id", F.col("valid_from").alias("updated_at"), F.struct("version", "known_for_department").alias("_known")))
    scores = dedupe_redelivered_rows(feed.where(valid_score(F.col("popularity"))).select("person_id", "popularity", *EVENT_ORDER))
    person = Window.partitionBy("person_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (versions.select("person_id", day.alias("_day"), "_known")
               .unionByName(feed.select("person_id", day.alias("_day")).distinct(), allowMissingColumns=True)
               .groupBy("person_id", "_day").agg(F.max("_known").alias("_last"))
               .select("person_id", "_day", F.max("_last").over(person).alias("_carried")))
    # Versions that begin at the very time of a score count, so equal times are in one frame.
    until = Window.partitionBy("person_id", "_day").orderBy("updated_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (scores.unionByName(versions, allowMissingColumns=True).withColumn("_day", day)
             .withColumn("_known", F.max("_known").over(until)).where("batch_id is not null")
             .join(carried, ["person_id", "_day"], "left"))
    return found.select("batch_id", "line_no", "person_id", "updated_at", "popularity",
                        F.coalesce("_known", "_carried")["known_for_department"].alias("known_for_department"))


def _level_finder(min_dates: int, penalty: float) -> Callable[[np.ndarray], list[int]]:
    """A function that splits a series into runs of one level; it gives where each run starts."""
    def starts(values: np.ndarray) -> list[int]:
        n = len(values)
        logs = np.log(values)
        logs = logs - logs.mean()
        sums, squares = np.concatenate([[0], np.cumsum(logs)]), np.concatenate([[0], np.cumsum(logs**2)])
        best, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        best[0] = 0
        for end in range(min_dates, n + 1):
            start = np.arange(end - min_dates + 1)
            cost = best[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + penalty
            last[end] = cost.argmin()
            best[end] = cost[last[end]]
        found, at = [], n
        while at > 0:
            at = int(last[at])
            found.append(at)
        return found[::-1]
    return starts


def popularity_change_points(daily: DataFrame, min_dates: int = 7, penalty: float = 0.5) -> DataFrame:
    """Dates on which a person's daily score moved to another level for ``min_dates`` values or more.

    ``daily`` has ``person_id, export_date, avg_popularity``, a row per person and date. Levels are those
    that fit the logarithms best, each run at the cost of ``penalty``. Returns ``person_id,
    change_date, level_before, level_after``, levels as geometric means.
    """
    starts = _level_finder(min_dates, penalty)

    @F.pandas_udf("array<struct<at: int, level_before: double, level_after: double>>")
    def changes(series: pd.Series) -> pd.Series:
        def one(values: np.ndarray) -> list[dict]:
            cuts = [*starts(values), len(values)]
            levels = [float(np.exp(np.log(values[a:b]).mean())) for a, b in zip(cuts, cuts[1:])]
            return [{"at": at, "level_before": x, "level_after": y} for at, x, y in zip(cuts[1:], levels, levels[1:])]
        return series.map(one)

    usable = daily.where((F.col("avg_popularity") > 0) & ~F.isnan("avg_popularity") & (F.col("avg_popularity") < float("inf")))
    series = (usable.groupBy("person_id")  # a row per calendar date at most
              .agg(F.sort_array(F.collect_list(F.struct("export_date", "avg_popularity"))).alias("days"))
              .where(F.size("days") >= 2 * min_dates))
    return (series.select("person_id", "days", F.explode(changes(F.col("days.avg_popularity"))).alias("change"))
            .select("person_id", F.get("days", F.col("change.at"))["export_date"].alias("change_date"), "change.level_before", "change.level_after"))


def run_department_at_score_time(spark: SparkSession, root: str) -> DataFrame:
    return department_at_score_time(tables.person_updates(spark, root))


def run_popularity_change_points(spark: SparkSession, root: str) -> DataFrame:
    return popularity_change_points(daily_means(tables.person_updates(spark, root)))


DEPARTMENT_AT_SCORE_TIME_SQL = f"""
SELECT batch_id, line_no, r.person_id, updated_at, popularity, arg_max(h.known_for_department, version) AS known_for_department
FROM ({DEDUPED_SQL}) r LEFT JOIN ({PERSON_DEPT_HISTORY_SQL}) h ON h.person_id = r.person_id AND valid_from <= updated_at
WHERE popularity IS NOT NULL AND NOT isnan(popularity) GROUP BY ALL
"""
