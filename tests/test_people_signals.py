"""Misspelt names, departments at score time, level changes and people per period."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import misspelt_names, score_history
from marquee.operators.profiling import normal_name
from marquee.plans import daily_summaries
from marquee.workspace import new_folder
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_department_at_score_time_equals_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(score_history.run_department_at_score_time(spark, root), root, score_history.DEPARTMENT_AT_SCORE_TIME_SQL)


def _one_slip(a: str, b: str) -> bool:
    cut = {a[:i] + a[i + 1:] for i in range(len(a))}
    if len(a) != len(b):
        return b in cut if len(a) == len(b) + 1 else a in {b[:i] + b[i + 1:] for i in range(len(b))}
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


def test_misspelt_names_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    # made-up names of few letters, so that many are a slip apart; some lie around the length from which only ends are indexed
    names = ["".join(rng.choice(list("abé"), n)) for n in rng.integers(1, 6, 120)]
    long = "".join(rng.choice(list("abcdefg"), 62))
    names += [long[:k] + x + long[k + y:] for k in (0, 20, 30, 31, 45) for x, y in (("z", 1), ("z", 0), ("", 1), ("", 3), (long[k + 1] + long[k], 2))] + [long, long * 9, "z" + long * 9]
    rows = [(i, name.title() if i % 3 else f" {name} ", "Art" if i % 5 else "Sound", int(rng.integers(1, 9))) for i, name in enumerate(names)]
    rows += [(900, None, "Art", 99), (901, "ab", None, 99)]
    people = spark.createDataFrame(rows, "person_id long, name string, known_for_department string, activity long")
    want = set()
    for i, name, dept, active in rows:
        near = [(-a, j, other) for j, other, d, a in rows if name and other and d == dept is not None and a > active
                and normal_name(name) != normal_name(other) and _one_slip(normal_name(name), normal_name(other))]
        if near:
            want.add((i, name, min(near)[1], min(near)[2]))
    got = [tuple(r) for r in misspelt_names.people_with_misspelt_names(people).collect()]
    assert len(got) == len(want) > 60 and set(got) == want


def test_registered_misspelt_names_are_a_slip_apart(spark, sf001):
    for r in misspelt_names.run_people_with_misspelt_names(spark, sf001).collect():
        assert r.person_id != r.likely_person_id and _one_slip(normal_name(r.name), normal_name(r.likely_name))


def _cost(logs, cuts, penalty):
    return sum(((logs[a:b] - logs[a:b].mean()) ** 2).sum() + penalty for a, b in zip(cuts, cuts[1:]))


def test_level_changes_have_the_lowest_cost():
    rng, n = np.random.default_rng(8), 13
    for _ in range(30):
        values = np.exp(rng.normal(size=n) * 0.3 + np.repeat(rng.normal(size=4), [3, 4, 2, 4]))
        every = [[0, *cuts, n] for k in range(4) for cuts in itertools.combinations(range(1, n), k)]
        best = min(_cost(np.log(values), c, 0.5) for c in every if min(np.diff(c)) >= 3)
        for factor in (1, 1000):
            assert math.isclose(_cost(np.log(values), [*score_history._level_finder(3, 0.5)(values * factor), n], 0.5), best, abs_tol=1e-9)


def test_popularity_change_points(spark):
    days = [(1, i, 10.0 if i < 8 else 40.0) for i in range(20)] + [(2, i, 5.0) for i in range(30)] + [(3, i, float(1 + 9 * (i > 5))) for i in range(13)]
    days += [(1, 30, float("nan")), (1, 31, float("inf")), (1, 32, -1.0), (1, 33, None)]
    daily = spark.createDataFrame(days, "person_id long, day int, avg_popularity double").selectExpr(
        "person_id", "date_add(date'2026-01-01', day) as export_date", "avg_popularity")
    got = [(r.person_id, str(r.change_date), round(r.level_before, 9), round(r.level_after, 9)) for r in score_history.popularity_change_points(daily).collect()]
    assert got == [(1, "2026-01-09", 10.0, 40.0)]


def test_people_per_period_from_summaries(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/person_updates.parquet")
    table = new_folder(spark, "t-summaries")
    late = F.col("batch_id") % 3 == 0
    daily_summaries.update_daily_summaries(feed.where(~late), table)
    daily_summaries.update_daily_summaries(feed.where(late), table)
    got = daily_summaries.distinct_people_any_period(spark.read.schema(daily_summaries.SCHEMA).parquet(table)).collect()
    people = {}
    for r in feed.select("export_date", "person_id").distinct().collect():
        people.setdefault(r.export_date, set()).add(r.person_id)
    assert len(got) == len(people) * (len(people) + 1) // 2
    found = {(r.from_date, r.to_date): r.people for r in got}
    for first in sorted(people):
        seen = set()
        for last in sorted(d for d in people if d >= first):
            seen |= people[last]
            assert abs(found[first, last] - len(seen)) <= max(1, 0.05 * len(seen))
