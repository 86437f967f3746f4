"""The master table of people, duplicate candidates, export changes, drift and merge audits."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import defaultdict

import pytest

from marquee.config import PEOPLE
from marquee.operators import identity, trends
from marquee.operators.profiling import normal_name
from marquee.plans import export_changes, person_master
from tests.conftest import scale_dir
from tests.oracle import assert_same_rows

CASES = [
    (trends.run_report_drift, trends.REPORT_DRIFT_SQL),
    (trends.run_report_restatement, trends.REPORT_RESTATEMENT_SQL),
    (identity.run_person_merge_audit, identity.PERSON_MERGE_AUDIT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, run, sql, scale):
    root = scale_dir(scale)
    assert_same_rows(run(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_person_master_matches_python(spark, scale):
    root = scale_dir(scale)
    feed = spark.read.parquet(f"{root}/person_updates.parquet")
    resolved = identity.run_resolve_person_ids(spark, root)
    final = {r.person_id: r.terminal_person_id for r in resolved.collect()}
    groups = defaultdict(list)
    for r in feed.collect():
        groups[final.get(r.person_id, r.person_id)].append(r)

    def last(rows, column, usable):
        found = [r for r in rows if r[column] is not None and usable(r[column])]
        key = lambda r: (r.updated_at, r.received_at, r.batch_id, r.line_no)
        return max(found, key=key)[column] if found else None

    text = lambda s: s.strip() != ""
    labels = {1: "Female", 2: "Male", 3: "Other", None: "Unknown"}
    want = {p: (last(rows, "name", text), labels[last(rows, "gender", lambda g: g in (1, 2, 3))],
                last(rows, "original_name", text), last(rows, "popularity", lambda x: x == x),
                len({r.person_id for r in rows}), min(r.updated_at for r in rows),
                max(r.updated_at for r in rows)) for p, rows in groups.items()}
    master = person_master.run_person_master_job(spark, root).collect()
    assert {r.person_id: (r.name, r.gender_label, r.original_name, r.popularity, r.source_ids,
                          r.first_updated_at, r.last_updated_at) for r in master} == want
    assert len(master) == len(want)

    alike = defaultdict(list)
    for r in master:
        if r.name is not None and r.known_for_department is not None:
            alike[r.known_for_department, normal_name(r.name)].append(r.person_id)
    expected = {p: (min(ids), len(ids)) for ids in alike.values() if len(ids) > 1 for p in ids}
    got = person_master.run_duplicate_people_candidates(spark, root).collect()
    assert {r.person_id: (r.group_id, r.people) for r in got} == expected


def test_duplicate_candidates_ignore_case_and_spacing(spark):
    # made-up people
    master = spark.createDataFrame([(1, "Ana  Lee", "Art"), (2, "ANA LEE ", "Art"), (3, "Ana Lee", "Crew"),
                                    (4, None, "Art")], "person_id bigint, name string, known_for_department string")
    got = {tuple(r) for r in person_master.duplicate_people_candidates(master).collect()}
    assert got == {(1, 1, "Ana  Lee", 2), (2, 1, "ANA LEE ", 2)}


def test_export_changes(spark):
    # made-up exports: the second date is delivered twice, the third lacks a column
    head = "name,gender,known_for_department,original_name,popularity\n"
    day = lambda n: dt.date(2026, 1, n)
    at = lambda h: dt.datetime(2026, 1, 9, h)
    files = spark.createDataFrame([
        (1, day(1), at(1), head + "Ana,1,Art,Ana,1.0\nBo,2,Art,,2.0\nBo,2,Art,,3.0\nCy,2,,Cy,1.0\n"),
        (2, day(2), at(2), head + "Ana,1,Art,Ana,9.0\nBo,2,Art,,3.0\n"),
        (3, day(2), at(3), head + "Ana,1,Art,Ana,5.0\nDi,1,Art,Di,n/a\n"),
        (4, day(3), at(4), "name,gender\nAna,1\nBo,2\n"),
        (5, day(4), at(5), head + "Ana,1,,Ana,5.0\nDi,1,,Di,n/a\n"),
    ], "file_id bigint, export_date date, received_at timestamp, body string")
    got = {tuple(r) for r in export_changes.export_changes(files, dataclasses.replace(PEOPLE, min_rows=1)).collect()}
    assert got == {
        (day(1), "Ana", "Ana", "added", None, 1.0), (day(1), "Bo", "", "added", None, 3.0),
        (day(2), "Ana", "Ana", "changed", 1.0, 5.0), (day(2), "Bo", "", "removed", 3.0, None),
        (day(2), "Di", "Di", "added", None, None),
        (day(4), "Ana", "Ana", "removed", 5.0, None), (day(4), "Di", "Di", "removed", None, None),
    }
