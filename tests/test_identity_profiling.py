"""Id resolution, profiles, approximate answers and learned answers."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.operators import approximate, identity, models, profiling
from marquee.operators.profiling import normal_name
from tests.conftest import scale_dir
from tests.oracle import assert_same_rows

CASES = [
    (identity.run_resolve_person_ids, identity.RESOLVE_PERSON_IDS_SQL),
    (identity.run_resolved_person_rows, identity.RESOLVED_PERSON_ROWS_SQL),
    (profiling.run_column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.run_department_variants, profiling.DEPARTMENT_VARIANTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_matches_duckdb_sql(spark, run, sql, scale):
    root = scale_dir(scale)
    assert_same_rows(run(spark, root), root, sql)


def test_department_variants_fold_case_fully(spark):
    # made-up departments
    df = spark.createDataFrame([("STRASSE",), ("stra\u00dfe ",), ("stra\u00dfe ",), ("Art",)],
                               "known_for_department string")
    got = {r.raw_value: (r.canonical, r.spellings) for r in profiling.department_variants(df).collect()}
    assert got == {"STRASSE": ("stra\u00dfe ", 2), "stra\u00dfe ": ("stra\u00dfe ", 2), "Art": ("Art", 1)}


def test_long_chains_and_loops(spark):
    # made-up merge log: a 40-step chain, a 5-id loop with a 3-id tail, a self-redirect
    rows = [(i, i + 1, "2026-01-01 00:00:00") for i in range(1, 41)]
    rows += [(100 + i, 100 + (i + 1) % 5, "2026-01-01 00:00:00") for i in range(5)]
    rows += [(200, 201, "2026-01-01 00:00:00"), (201, 202, "2026-01-01 00:00:00"),
             (202, 103, "2026-01-01 00:00:00"), (300, 300, "2026-01-01 00:00:00"),
             (400, 1, "2026-01-01 00:00:00"), (400, 500, "2026-02-01 00:00:00")]
    df = spark.createDataFrame(rows, "from_person_id bigint, to_person_id bigint, merged_at string") \
        .withColumn("merged_at", F.to_timestamp("merged_at"))
    got = {r.person_id: (r.terminal_person_id, r.hops, r.in_cycle)
           for r in identity.resolve_person_ids(spark, df).collect()}
    assert got[1] == (41, 40, False) and got[40] == (41, 1, False)
    assert all(got[100 + i] == (100, None, True) for i in range(5))
    assert got[200] == (100, None, True)
    assert got[300] == (300, 0, False)
    assert got[400] == (500, 1, False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_variants_match_python(spark, scale):
    root = scale_dir(scale)
    df = spark.read.parquet(f"{root}/person_updates.parquet")
    raw, norm = defaultdict(set), defaultdict(set)
    for r in df.select("person_id", "name").where("name IS NOT NULL").distinct().collect():
        raw[r.person_id].add(r.name)
        n = normal_name(r.name)
        if n:
            norm[r.person_id].add(n)
    want = {p: (len(raw[p]), len(norm[p])) for p in raw}
    got = {r.person_id: (r.raw_names, r.normal_names)
           for r in profiling.run_person_name_variants(spark, root).collect()}
    assert got == want


def test_approximate_bounds(spark):
    root = scale_dir("sf0.01")
    df = spark.read.parquet(f"{root}/person_updates.parquet")
    from marquee.operators.cleaning import clean_people
    cleaned = clean_people(df)
    exact = {r.known_for_department: r.c for r in
             cleaned.groupBy("known_for_department").agg(F.count_distinct("person_id").alias("c")).collect()}
    est = {r.known_for_department: r.est_people
           for r in approximate.run_approx_distinct_people_by_dept(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] and est[d] >= 1 for d in exact)

    scores = defaultdict(list)
    for r in cleaned.select("known_for_department", "popularity").collect():
        if r.popularity is not None and not math.isnan(r.popularity):
            scores[r.known_for_department].append(r.popularity)
    for r in approximate.run_approx_popularity_quantiles(spark, root).collect():
        vals = sorted(scores[r.known_for_department])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not vals:
                assert v is None
                continue
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert (q - 0.01) * len(vals) <= rank <= (q + 0.01) * len(vals) + 1

    counts = Counter(r.person_id for r in df.select("person_id").collect())
    n = sum(counts.values())
    got = {r.person_id: r.est_rows for r in approximate.run_approx_frequent_people(spark, root).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_gender_imputation_quality(spark, scale):
    rows = models.run_impute_unknown_gender(spark, scale_dir(scale)).collect()
    held = [r for r in rows if r.held_out and r.known_label is not None]
    assert held
    hit = sum(r.predicted_label == r.known_label for r in held) / len(held)
    assert hit >= 0.9, hit
    assert all(r.predicted_label in ("Female", "Male", "Other") for r in rows)
    assert all(r.held_out for r in rows if r.known_label is None)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_quality(spark, scale):
    rows = models.run_forecast_next_day_popularity(spark, scale_dir(scale)).collect()
    errors = [abs(r.forecast - r.actual) / r.actual for r in rows if r.actual > 0]
    assert errors and statistics.median(errors) <= 0.25


def test_name_form_does_not_change_the_prediction(spark):
    import datetime as dt
    import unicodedata
    # made-up people: first names tied to a gender, then one unlabelled person per
    # spelling variant of the same name (case, surrounding spaces, decomposed accents)
    t = dt.datetime(2026, 1, 1)
    rows = []
    pid = 0
    for first, code in [("Zoé", 1), ("Marek", 2), ("Ilse", 1), ("Tomás", 2)]:
        for i in range(30):
            pid += 1
            rows.append((pid, f"{first} Family{i}", code))
    variants = ["Zoé Novak", "  ZOÉ NOVAK ", unicodedata.normalize("NFD", "Zoé Novak"),
                "zoé   novak"]
    for name in variants:
        pid += 1
        rows.append((pid, name, None))
    schema = ("person_id bigint, name string, gender int")
    df = spark.createDataFrame(rows, schema).withColumn("updated_at", F.lit(t))
    got = {r.person_id: r.predicted_label for r in models.impute_unknown_gender(df).collect()}
    predicted = {got[p] for p in range(pid - len(variants) + 1, pid + 1)}
    assert predicted == {"Female"}
