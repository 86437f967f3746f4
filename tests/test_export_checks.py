"""Checks and loads of delivered exports, the stored reports, and the archive of all exports."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.config import PEOPLE
from marquee.operators import analytics, quality
from marquee.operators.cleaning import clean_people
from marquee.plans import daily_job, export_archive, file_jobs
from marquee.sources import csv_text
from marquee.workspace import new_folder
from tests.oracle import _norm
from tests.python_csv import py_people, py_records


def _sorted(df, columns=None):
    return sorted((tuple(_norm(v) for v in r) for r in df.select(columns or df.columns).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_checks_equal_python_csv(spark, request, folder):
    root = request.getfixturevalue(folder)
    files = spark.read.parquet(f"{root}/export_files.parquet").collect()
    want = {r.file_id: py_records(r.body) for r in files}
    profile = {r.file_id: r for r in quality.run_load_profile(spark, root).collect()}
    assert {k: (r.row_count, r.columns, r.engine_version) for k, r in profile.items()} == {
        k: (max(len(rows) - 1, 0), rows[0] if rows else [], spark.version) for k, rows in want.items()}
    reconciled = {r.file_id: tuple(r)[1:] for r in quality.run_load_reconcile(spark, root).collect()}
    assert reconciled == {k: (n, "OK" if n > 9000 else "FAILED", n, "OK" if n > 9000 else "FAILED")
                          for k, n in ((k, max(len(rows) - 1, 0)) for k, rows in want.items())}


def test_reconcile_fails_on_a_lost_record_and_stops_the_job(spark):
    body = "name,gender\n" + "".join(f"N{i},1\n" for i in range(12))
    files = spark.createDataFrame([(1, body), (2, body), (3, "name\nx\n"), (4, "")], "file_id long, body string")
    loaded = csv_text.load_texts(files, ("name",))
    got = quality.load_reconcile(quality.load_counts(loaded.where("file_id != 2 or record_no != 5")), min_rows=10)
    assert {r.file_id: tuple(r)[1:] for r in got.collect()} == {
        1: (12, "OK", 12, "OK"), 2: (12, "OK", 11, "FAILED"), 3: (1, "FAILED", 1, "FAILED"), 4: (0, "FAILED", 0, "FAILED")}
    quality.enforce(got.where("file_id = 1"), "Load")
    with pytest.raises(quality.QualityError, match="loaded_rows=11"):
        quality.enforce(got.where("file_id = 2"), "Load")


def test_stored_reports_equal_their_operators(spark, sf001):
    cleaned = clean_people(spark.read.parquet(f"{sf001}/person_updates.parquet"))
    want = {"dept_stats": analytics.dept_stats(cleaned), "gender_distribution": analytics.gender_distribution(cleaned),
            "top3_by_dept": analytics.top3_by_dept(cleaned)}
    got = {r.report: r for r in daily_job.run_report_tables_write(spark, sf001).collect()}
    assert set(got) == set(want)
    for name, report in want.items():
        back = spark.read.parquet(got[name].path)
        assert got[name].rows == back.count()
        if name == "dept_stats":  # means depend on the order of sums in their last digits
            back, report = (df.withColumn("avg_popularity", F.round("avg_popularity", 6)) for df in (back, report))
        assert _sorted(back, report.columns) == _sorted(report)


# ---- made-up exports with further columns ----

HEADER = [*PEOPLE.required_columns, "id", "Name", "odd name "]


def _body(n, tag, header=HEADER):
    rows = ([f"{tag}{i}", "1", "Acting" if i % 4 else "", f"O{i}", f"{i}.5", str(i), "other", "" if i % 2 else "z"] for i in range(n))
    return "\n".join(",".join(r[:len(header)]) for r in [header, *rows]) + "\n"


def _exports(spark):
    day, t = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(1, day, t, _body(200, "a")), (2, day, t + dt.timedelta(hours=1), _body(150, "b")), (3, day, t + dt.timedelta(hours=2), _body(20, "c")),
            (4, day + dt.timedelta(1), t + dt.timedelta(1), _body(130, "d", HEADER[:5])), (5, day + dt.timedelta(2), t, _body(300, "e", HEADER[:4])),
            (6, day, t + dt.timedelta(hours=1), _body(140, "f"))]
    return spark.createDataFrame(rows, "file_id long, export_date date, received_at timestamp, body string")


def test_archive_keeps_the_last_valid_export_of_each_date(spark):
    config, out = dataclasses.replace(PEOPLE, min_rows=100), new_folder(spark, "t-archive")
    files, day = _exports(spark), dt.date(2026, 1, 1)
    early = export_archive.archive_exports(files.where("file_id != 6"), out, config=config)
    assert {(r.export_date, r.file_id) for r in early.select("export_date", "file_id").distinct().collect()} == {
        (day, 2), (day + dt.timedelta(1), 4)}
    later = _sorted(early.where(F.col("export_date") != day))
    # a corrected delivery replaces its own date only
    table = export_archive.archive_exports(files.orderBy(F.desc("file_id")), out, [day], config)
    assert _sorted(table.where(F.col("export_date") != day)) == later
    first = table.where(F.col("export_date") == day)
    assert first.count() == len([i for i in range(140) if i % 4]) and {r.file_id for r in first.select("file_id").distinct().collect()} == {6}
    assert first.where("record_no = 3").first().extra == {"id": "2", "Name": "other", "odd name ": "z"}
    status = {r.export_date: (r.cleaned_rows, r.outcome) for r in spark.read.parquet(f"{out}/status").collect()}
    assert status == {day: (105, "notify_success"), day + dt.timedelta(1): (97, "notify_warning")}
    reasons = {r.file_id: r.reason for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert reasons == {3: "20 records, need more than 100", 5: "missing columns: popularity"}
    for name in ("reports/dept_stats", "reports/top3_by_dept", "partitioned"):
        assert spark.read.parquet(f"{out}/{name}").select("export_date").distinct().count() == 2


def test_archive_of_delivered_exports(spark):
    root = "sf0.1"
    from tests.conftest import scale_dir
    files = spark.read.parquet(f"{scale_dir(root)}/export_files.parquet").collect()
    last = {}
    for r in files:
        records = py_records(r.body)
        if len(records) > 9001 and set(PEOPLE.required_columns) <= set(records[0]):
            last[r.export_date] = max(last.get(r.export_date, (r.received_at, -1, "")), (r.received_at, r.file_id, r.body))
    want = set()
    for date, (_, file_id, body) in last.items():
        header, *data = py_records(body)
        at = header.index("id") if "id" in header else None
        want |= {(date, file_id, p[1], p[2], data[p[1] - 1][at] or None if at is not None else None)
                 for p in py_people(file_id, body) if p[2] is not None and p[4] not in (None, "")}
    got = export_archive.run_export_archive_job(spark, scale_dir(root)).select("export_date", "file_id", "record_no", "name", "id").collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_jobs_split_large_files_and_keep_further_columns(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, text in {"people_2026-01-01.csv": "﻿" + _body(3000, "a"), "people_2026-01-02.csv": "\n\n" + _body(50, "b").replace("\n", "\r\n"),
                       "other.csv": _body(2500, "c", HEADER[:4]), "empty.csv": ""}.items():
        (folder / name).write_text(text, encoding="utf-8", newline="")
    config, out = dataclasses.replace(PEOPLE, min_rows=100), new_folder(spark, "t-large")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several tasks a file
    try:
        full = file_jobs.full_people_report_job_for_path(spark, str(folder), out, config).collect()
        ingest = file_jobs.ingest_people_job_for_path(spark, str(folder), out, config).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.source_rows, r.outcome, r.cleaned_rows) for r in full) == [
        (50, "failed_row_gate", None), (2500, "failed_schema", None), (3000, "notify_success", 2250)]
    assert sorted((r.validated_rows, r.loaded_rows or 0, r.outcome) for r in ingest) == [
        (50, 0, "failed_row_gate"), (2500, 2500, "failed_load"), (3000, 3000, "written")]
    people = spark.read.parquet(f"{out}/cleaned")
    assert {str(r.export_date) for r in people.select("export_date").distinct().collect()} == {"2026-01-01"}
    assert people.where("name = 'a6'").first().extra == {"id": "6", "Name": "other", "odd name ": "z"}
