"""Cleaning rules against DuckDB SQL, and the hand-derived edge fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import analytics, cleaning
from tests.oracle import assert_same_rows

CASES = [
    (cleaning.run_empty_to_null, cleaning.EMPTY_TO_NULL_SQL),
    (cleaning.run_drop_missing_keys, cleaning.DROP_MISSING_KEYS_SQL),
    (cleaning.run_decode_gender, cleaning.DECODE_GENDER_SQL),
    (cleaning.run_popularity_tier, cleaning.POPULARITY_TIER_ONLY_SQL),
    (cleaning.run_clean_people, cleaning.CLEAN_PEOPLE_SQL),
    (cleaning.run_quarantine_bad_rows, cleaning.QUARANTINE_BAD_ROWS_SQL),
    (cleaning.run_decode_gender_lookup, cleaning.DECODE_GENDER_LOOKUP_SQL),
    (cleaning.run_unknown_gender_codes, cleaning.UNKNOWN_GENDER_CODES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, run, sql, scale):
    from tests.conftest import scale_dir
    root = scale_dir(scale)
    assert_same_rows(run(spark, root), root, sql)


EDGE_ROWS = [
    # name, gender, department, original_name, popularity, label, tier
    ("Ana", 1, "Acting", "Ana", 40.0, "Female", "A-list"),
    ("Bo", 2, "Acting", "Bo", 39.5, "Male", "B-list"),
    ("Cy", 3, "Acting", "Cy", 20.0, "Other", "B-list"),
    ("Di", 0, "Acting", "Di", 19.5, "Unknown", "C-list"),
    ("Ed", 2, "Art", "Ed", 10.0, "Male", "C-list"),
    ("Ed", 2, "Art", "Ed", 10.0, "Male", "C-list"),
    ("Fa", 9, "Art", None, 9.5, "Unknown", "Unknown"),
    ("Fa", 1, "Art", "Fa", 9.5, "Female", "Unknown"),
    ("", None, "Sound", "Gu", None, "Unknown", "Unknown"),
    ("Hu", 1, " ", "Hu", -1.0, "Female", "Unknown"),
    (None, 1, "Acting", "Io", 99.0, None, None),
    ("Jo", 2, "", "Jo", 99.0, None, None),
    ("Ky", 2, None, "Ky", 99.0, None, None),
]
EDGE_SCHEMA = ("name string, gender int, known_for_department string, original_name string, "
               "popularity double")


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame([r[:5] for r in EDGE_ROWS], EDGE_SCHEMA)


def test_edge_labels(edge):
    got = sorted((r.name, r.gender, r.known_for_department, r.original_name, r.popularity,
                  r.gender_label, r.popularity_tier)
                 for r in cleaning.clean_people(edge).collect())
    want = sorted((r for r in EDGE_ROWS if r[5] is not None),
                  key=lambda r: tuple((x is None, x) for x in r))
    assert sorted(got, key=lambda r: tuple((x is None, x) for x in r)) == want


def test_edge_reports(edge):
    cleaned = cleaning.clean_people(edge)
    stats = {r.known_for_department: (r.person_count, r.avg_popularity, r.popularity_count)
             for r in analytics.dept_stats(cleaned).collect()}
    assert stats == {"Acting": (4, 29.75, 4), "Art": (4, 9.75, 4), " ": (1, -1.0, 1),
                     "Sound": (1, None, 0)}
    genders = {r.gender_label: r.person_count
               for r in analytics.gender_distribution(cleaned).collect()}
    assert genders == {"Female": 3, "Male": 3, "Unknown": 3, "Other": 1}
    mean = analytics.weighted_mean(analytics.dept_stats(cleaned)).first().avg_popularity
    assert mean == pytest.approx(157 / 9)
    ranks = {(r.known_for_department, r.row_number): (r.name, r.original_name)
             for r in analytics.top3_by_dept(cleaned).collect()}
    assert ranks[("Acting", 3)] == ("Cy", "Cy")
    assert ranks[("Art", 1)] == ("Ed", "Ed") and ranks[("Art", 2)] == ("Ed", "Ed")
    assert ranks[("Art", 3)] == ("Fa", None)
    assert ("Acting", 4) not in ranks


def test_nan_is_top_tier_and_ranks_first(spark):
    df = spark.createDataFrame([("a", 1, "X", "a", float("nan")), ("b", 1, "X", "b", 50.0)],
                               EDGE_SCHEMA)
    cleaned = cleaning.clean_people(df)
    assert {r.popularity_tier for r in cleaned.collect()} == {"A-list"}
    first = analytics.top3_by_dept(cleaned).where(F.col("row_number") == 1).first()
    assert first.name == "a"


def test_cleaning_is_narrow_and_pushes_the_filter(spark, sf001):
    df = cleaning.run_clean_people(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "IsNotNull(name)" in plan
