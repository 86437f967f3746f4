"""Physical plan properties that keep the queries cheap on large data."""

from __future__ import annotations

from marquee.operators import analytics, cleaning, feed
from marquee.plans import file_jobs
from marquee.plans.snapshots import in_arrival_window


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_parse_never_shuffles(spark, sf001):
    plan = _plan(file_jobs.run_csv_export_scan(spark, sf001))
    assert "Exchange" not in plan and "Generate" in plan


def test_code_list_is_broadcast(spark, sf001):
    plan = _plan(cleaning.run_decode_gender_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_group_statistics_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.dept_stats(cleaning.run_clean_people(spark, sf001)))
    assert "partial_count" in plan and plan.count("Exchange") == 1
    assert "ReadSchema: struct<name:string,known_for_department:string,popularity:double>" in plan


def test_daily_popularity_shuffles_twice_at_most(spark, sf001):
    plan = _plan(feed.run_person_daily_popularity(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2


def test_arrival_windows_reach_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/person_updates.parquet").where(in_arrival_window(2940, 7))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(received_at), GreaterThanOrEqual(received_at" in plan
