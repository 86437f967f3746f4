"""A report written out by hand, gate boundaries and enforcement."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from marquee.config import PEOPLE
from marquee.functions.text import fixed4, plain_double
from marquee.operators import quality
from marquee.operators.analytics import dept_stats, gender_distribution, top3_by_dept
from marquee.operators.cleaning import clean_people
from marquee.operators.report import report_lines

EXPECTED_REPORT = """\
People popularity report
Created at: 2026-01-02T03:04:05
Total rows: 6
Cleaned rows: 6
Average popularity: 19.3750

Top 5 departments by people:
Acting: 4, average 25.0000
Sound: 2, average 2.5000

Gender distribution:
Female: 3
Male: 2
Unknown: 1

Top 3 in each department:
Acting | 1 | Ada | 60.0
Acting | 2 | Ben | 10.0
Acting | 3 | Cleo | 5.0
Sound | 1 | Eve | 2.5
Sound | 2 | Fay | None"""


def test_report_of_a_few_people(spark):
    # made-up people; the last two are dropped by the cleaning
    rows = [("Ada", 1, "Acting", 60.0), ("Ben", 2, "Acting", 10.0), ("Cleo", 1, "Acting", 5.0),
            ("Dan", 2, "Acting", None), ("Eve", 1, "Sound", 2.5), ("Fay", 7, "Sound", None),
            (None, 1, "Sound", 90.0), ("Gus", 2, "", 90.0)]
    people = clean_people(spark.createDataFrame(
        [(n, g, d, n, p) for n, g, d, p in rows],
        "name string, gender int, known_for_department string, original_name string, popularity double"))
    lines = report_lines(dept_stats(people), gender_distribution(people), top3_by_dept(people),
                         "2026-01-02T03:04:05")
    got = "\n".join(r.line for r in lines.orderBy("line_no").collect())
    assert got == EXPECTED_REPORT


def test_number_text(spark):
    vals = [0.03125, 1234.5, -1.0, 0.0, 47.8017, 1e7, 0.0005, 123456789.123, None,
            float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select(fixed4(F.col("x")).alias("f"), plain_double(F.col("x")).alias("p")).collect()
    assert [r.f for r in got] == ["0.0312", "1234.5000", "-1.0000", "0.0000", "47.8017",
                                  "10000000.0000", "0.0005", "123456789.1230", "0.0000", "nan"]
    assert [r.p for r in got] == ["0.03125", "1234.5", "-1.0", "0.0", "47.8017", "10000000.0",
                                  "0.0005", "123456789.123", "None", "nan"]


def _outline(spark, counts):
    return spark.createDataFrame([(i, ["name"], n) for i, n in enumerate(counts)],
                                 "file_id bigint, header array<string>, data_records bigint")


def test_row_gate_is_strict(spark):
    got = {r.row_count: r.status for r in
           quality.source_row_gate(_outline(spark, [0, 9000, 9001])).collect()}
    assert got == {0: "FAILED", 9000: "FAILED", 9001: "OK"}
    with pytest.raises(quality.QualityError, match="more than 9000"):
        quality.enforce_row_gate(quality.source_row_gate(_outline(spark, [9000])))


def test_schema_check_lists_missing_sorted(spark):
    outline = spark.createDataFrame(
        [(1, ["Name", "gender", "popularity "], 5), (2, list(PEOPLE.required_columns), 5)],
        "file_id bigint, header array<string>, data_records bigint")
    got = {r.file_id: (r.missing, r.status) for r in quality.schema_check(outline).collect()}
    assert got[1] == ("known_for_department, name, original_name, popularity", "FAILED")
    assert got[2] == ("", "OK")
    with pytest.raises(quality.QualityError, match="known_for_department, name"):
        quality.enforce_schema(quality.schema_check(outline))


@pytest.mark.parametrize("n,branch", [(PEOPLE.quality_threshold, "notify_warning"),
                                      (PEOPLE.quality_threshold + 1, "notify_success")])
def test_quality_gate_boundaries(spark, n, branch):
    totals = spark.createDataFrame([(n, n)], "total_rows bigint, total_popularity_count bigint")
    gate = quality.quality_gate(totals)
    row = quality.status_message(gate).first()
    assert row.branch == branch
    if branch == "notify_success":
        assert row.message == f"Pipeline finished successfully: {n} rows processed"
    else:
        assert row.message == f"WARNING: fewer rows than expected — {n}"


def test_custom_threshold(spark):
    config = dataclasses.replace(PEOPLE, quality_threshold=5)
    totals = spark.createDataFrame([(6, 6)], "total_rows bigint, total_popularity_count bigint")
    assert quality.quality_gate(totals, config).first().branch == "notify_success"


def test_reconcile_fails_on_mismatch(spark, sf001):
    stats = dept_stats(clean_people(spark.read.parquet(f"{sf001}/person_updates.parquet")))
    assert quality.report_reconcile(1, stats).first().status == "FAILED"
    with pytest.raises(quality.QualityError):
        quality.enforce(quality.report_reconcile(1, stats), "Report reconciliation")
    with pytest.raises(quality.QualityError, match="Missing"):
        quality.enforce_present(None, "report row count")
    with pytest.raises(quality.QualityError, match="Missing"):
        quality.enforce_present(True, "integer row count")


@pytest.mark.parametrize("n,branch", [(PEOPLE.quality_threshold, "notify_warning"),
                                      (PEOPLE.quality_threshold + 1, "notify_success")])
def test_scalar_branch(n, branch):
    assert quality.quality_branch(n) == branch
    assert f" {n}" in quality.branch_message(branch, n)


def test_scalar_branch_needs_a_total():
    with pytest.raises(quality.QualityError, match="Missing"):
        quality.quality_branch(None)
