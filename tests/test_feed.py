"""Feed operators against DuckDB SQL, and merge semantics of the current table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import feed
from marquee.plans import snapshots
from marquee.workspace import new_folder
from tests.conftest import scale_dir
from tests.oracle import assert_same_rows

CASES = [
    (feed.run_dedupe_redelivered_rows, feed.DEDUPE_REDELIVERED_ROWS_SQL),
    (feed.run_person_dept_history, feed.PERSON_DEPT_HISTORY_SQL),
    (feed.run_person_daily_popularity, feed.PERSON_DAILY_POPULARITY_SQL),
    (feed.run_popularity_day_change, feed.POPULARITY_DAY_CHANGE_SQL),
    (feed.run_top_movers_daily, feed.TOP_MOVERS_DAILY_SQL),
    (feed.run_rolling_7day_popularity, feed.ROLLING_7DAY_POPULARITY_SQL),
    (feed.run_tier_transitions, feed.TIER_TRANSITIONS_SQL),
    (feed.run_late_row_audit, feed.LATE_ROW_AUDIT_SQL),
    (feed.run_daily_quality_status, feed.DAILY_QUALITY_STATUS_SQL),
    (feed.run_daily_dept_stats, feed.DAILY_DEPT_STATS_SQL),
    (feed.run_daily_gender_distribution, feed.DAILY_GENDER_DISTRIBUTION_SQL),
    (feed.run_daily_top3_by_dept, feed.DAILY_TOP3_BY_DEPT_SQL),
    (feed.run_distinct_people_by_dept_day, feed.DISTINCT_PEOPLE_BY_DEPT_DAY_SQL),
    (snapshots.run_latest_person_snapshot, feed.LATEST_PERSON_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, run, sql, scale):
    root = scale_dir(scale)
    assert_same_rows(run(spark, root), root, sql)


def test_dept_history_hot_split_gives_the_same_versions(spark):
    root = scale_dir("sf0.01")
    df = spark.read.parquet(f"{root}/person_updates.parquet")
    whole = sorted(map(tuple, feed.person_dept_history(df, hot_rows=10**12).collect()))
    split = feed.person_dept_history(df, hot_rows=50, bucket_seconds=3600)
    assert whole == sorted(map(tuple, split.collect()))


SNAP = ("person_id bigint, name string, gender int, known_for_department string, "
        "original_name string, popularity double, updated_at timestamp, "
        "received_at timestamp, batch_id bigint, line_no int")


def _row(pid, name, upd_h, rec_h, batch, line):
    base = dt.datetime(2026, 1, 1)
    return (pid, name, 1, "Acting", name, 1.0, base + dt.timedelta(hours=upd_h),
            base + dt.timedelta(hours=rec_h), batch, line)


def test_late_rows_never_overwrite_and_merges_are_idempotent(spark):
    current = spark.createDataFrame([], SNAP)
    newer = spark.createDataFrame([_row(1, "new", 10, 11, 2, 1)], SNAP)
    late = spark.createDataFrame([_row(1, "old", 5, 40, 9, 1)], SNAP)
    once = feed.upsert_latest(feed.upsert_latest(current, newer), late)
    twice = feed.upsert_latest(once, late)
    assert [r.name for r in once.collect()] == ["new"]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_snapshot_resumes_after_a_stop(spark):
    root = scale_dir("sf0.01")
    df = spark.read.parquet(f"{root}/person_updates.parquet")
    state = new_folder(spark, "snapshot-test")
    snapshots.merge_in_arrival_order(spark, df, state, slice_days=30, stop_after=2)
    resumed = snapshots.merge_in_arrival_order(spark, df, state, slice_days=30)
    again = snapshots.merge_in_arrival_order(spark, df, state, slice_days=30)
    oneshot = sorted(map(tuple, feed.latest_records(df).collect()))
    assert sorted(map(tuple, resumed.collect())) == oneshot
    assert again.count() == resumed.count()
    ledger = spark.read.parquet(f"{state}/ledger")
    assert ledger.groupBy("slice").count().where(F.col("count") > 1).count() == 0


TREND_CASES = [
    ("run_dept_share_trend", "DEPT_SHARE_TREND_SQL"),
    ("run_person_tier_history", "PERSON_TIER_HISTORY_SQL"),
]


@pytest.mark.parametrize("run,sql", TREND_CASES, ids=[c[0] for c in TREND_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trends_match_duckdb_sql(spark, run, sql, scale):
    from marquee.operators import trends
    root = scale_dir(scale)
    assert_same_rows(getattr(trends, run)(spark, root), root, getattr(trends, sql))


def test_file_outcomes_by_date(spark):
    from marquee.config import PEOPLE
    from marquee.operators import trends
    from tests.python_csv import py_records
    root = scale_dir("sf0.1")
    files = spark.read.parquet(f"{root}/export_files.parquet")
    got = {r.export_date: (r.files, r.passed, r.failed_row_gate, r.missing_columns)
           for r in trends.file_outcomes_by_date(files).collect()}
    want = {}
    for r in files.collect():
        recs = py_records(r.body)
        header, n = (recs[0] if recs else []), max(len(recs) - 1, 0)
        ok_rows, ok_head = n > 9000, all(c in header for c in PEOPLE.required_columns)
        f, p, g, m = want.get(r.export_date, (0, 0, 0, 0))
        want[r.export_date] = (f + 1, p + (ok_rows and ok_head), g + (not ok_rows), m + (not ok_head))
    assert got == want
