"""Writers, the per-file jobs, incremental maintenance and duplicate deliveries."""

from __future__ import annotations

import dataclasses
import datetime as dt
import glob
import math

import pytest
from pyspark.sql import functions as F

from marquee.config import PEOPLE
from marquee.operators import quality
from marquee.operators.cleaning import clean_people
from marquee.operators.deliveries import duplicate_file_deliveries
from marquee.plans import daily_job, file_jobs, incremental
from marquee.sources import csv_text, sinks
from marquee.workspace import new_folder
from tests.conftest import scale_dir
from tests.python_csv import py_people, py_records

SCHEMA = ("name string, gender int, known_for_department string, original_name string, "
          "popularity double")


def _plain(r):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r)


def _rows(df):
    return sorted((_plain(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_cleaned_write_counts_in_the_write_and_replaces(spark, sf001):
    paths = daily_job.JobPaths(new_folder(spark, "t-clean"))
    feed = spark.read.parquet(f"{sf001}/person_updates.parquet")
    n = daily_job.write_cleaned(feed, paths)
    back = spark.read.parquet(paths.cleaned)
    assert n == back.count() == clean_people(feed).count()
    assert _rows(back) == _rows(clean_people(feed))
    daily_job.write_cleaned(feed.limit(10), paths)
    assert spark.read.parquet(paths.cleaned).count() <= 10


def test_partitioned_copy_round_trip_and_pruning(spark):
    # made-up departments with characters that matter in folder names
    names = ["007", "a/b", " ", "Print & Web", "Acting", "Acting ", "acting"]
    rows = [(f"p{i}", 1, d, None, float(i)) for i, d in enumerate(names * 3)]
    cleaned = clean_people(spark.createDataFrame(rows, SCHEMA))
    paths = daily_job.JobPaths(new_folder(spark, "t-part"))
    sinks.write_parquet_counted(cleaned, paths.cleaned)
    daily_job.write_partitioned(spark, paths)
    back = daily_job.read_partitioned(spark, paths)
    got = {r.known_for_department: r["count"] for r in back.groupBy("known_for_department").count().collect()}
    assert got == {d: 3 for d in names}
    one = sinks.read_partition(spark, paths.partitioned, daily_job.cleaned_schema(spark, paths),
                               "known_for_department", "007")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and one.count() == 3
    # a rerun without a department leaves no stale folder behind
    sinks.write_parquet_counted(cleaned.where(F.col("known_for_department") != "a/b"),
                                paths.cleaned)
    daily_job.write_partitioned(spark, paths)
    assert "a/b" not in {r.known_for_department for r in
                         daily_job.read_partitioned(spark, paths).select("known_for_department").distinct().collect()}


def test_text_report_file_holds_the_lines_in_order(spark, sf001):
    out = daily_job.run_text_report_write(spark, sf001).first()
    path = out.report_path.replace("file:", "")
    text = open(path, encoding="utf-8").read()
    assert text.endswith("\n")
    lines = text.split("\n")[:-1]
    assert lines[0] == "People popularity report"
    assert lines[2] == f"Total rows: {out.row_count}"
    assert out.created_at == "2026-07-01T00:00:00"


def test_quarantine_split_adds_up(spark, sf001):
    paths = daily_job.JobPaths(new_folder(spark, "t-quarantine"))
    feed = spark.read.parquet(f"{sf001}/person_updates.parquet")
    counts = daily_job.write_quarantine_split(feed, paths)
    assert counts["accepted"] + counts["rejected"] == counts["input"] == feed.count()
    accepted = daily_job.accepted_rows(spark, paths, feed.schema).select(*clean_people(feed).columns)
    assert _rows(accepted) == _rows(clean_people(feed))


def _file(file_id, name, rows, received, header=PEOPLE.required_columns, bom=False, crlf=False):
    nl = "\r\n" if crlf else "\n"
    lines = [",".join(header)] + [",".join(r) for r in rows]
    body = ("﻿" if bom else "") + nl.join(lines) + nl
    return (file_id, name, dt.date(2026, 1, 1), received, body)


FILES_SCHEMA = "file_id bigint, file_name string, export_date date, received_at timestamp, body string"


def _made_up_files(spark):
    # made-up export files: a passing one, a small one, one lacking a column, a re-send
    t0 = dt.datetime(2026, 1, 2, 1, 0, 0)
    good = [(f"N{i}", str(i % 4), "Acting" if i % 3 else "Sound", f"O{i}", f"{i}.5")
            for i in range(150)]
    files = [
        _file(1, "people_a.csv", good, t0, bom=True, crlf=True),
        _file(2, "people_b.csv", good[:20], t0 + dt.timedelta(hours=1)),
        _file(3, "people_c.csv", [r[:4] for r in good], t0 + dt.timedelta(hours=2),
              header=PEOPLE.required_columns[:4]),
        _file(4, "people_a.csv", good, t0 + dt.timedelta(days=1, seconds=7.9), bom=True,
              crlf=True),
    ]
    return spark.createDataFrame(files, FILES_SCHEMA)


def _file_ids(spark, path):
    return {r.file_id for r in spark.read.parquet(path).select("file_id").distinct().collect()}


def test_full_job_on_made_up_files(spark):
    files = _made_up_files(spark)
    config = dataclasses.replace(PEOPLE, min_rows=100)
    out_root = new_folder(spark, "t-full")
    got = {r.file_id: r for r in file_jobs.full_people_report_job(spark, files, out_root, config).collect()}
    assert got[2].outcome == "failed_row_gate" and got[2].cleaned_rows is None
    assert got[3].outcome == "failed_schema" and got[3].missing_columns == "popularity"
    for fid in (1, 4):
        body = files.where(F.col("file_id") == fid).first().body
        kept = [r for r in py_people(fid, body) if r[2] is not None and r[4] not in (None, "")]
        assert got[fid].cleaned_rows == len(kept) == 150
        assert got[fid].avg_popularity == pytest.approx(sum(r[6] for r in kept) / len(kept))
        assert got[fid].outcome == "notify_success"
        assert got[fid].message == "Pipeline finished successfully: 150 rows processed"
    assert _file_ids(spark, f"{out_root}/cleaned") == {1, 4}
    # the reports of a date's deliveries follow one another in one file
    reports = glob.glob(out_root + "/final_report/export_date=2026-01-01/*.txt")
    assert len(reports) == 1 and open(reports[0], encoding="utf-8").read().count(PEOPLE.labels.title) == 2


def test_ingest_job_on_made_up_files(spark):
    files = _made_up_files(spark)
    config = dataclasses.replace(PEOPLE, min_rows=100)
    got = {r.file_id: r for r in
           file_jobs.ingest_people_job(spark, files, new_folder(spark, "t-ingest"), config).collect()}
    assert got[1].outcome == "written" and got[1].cleaned_rows == 150
    assert got[1].validated_rows == got[1].loaded_rows == 150
    assert got[2].outcome == "failed_row_gate" and got[2].loaded_rows is None
    assert got[2].cleaned_rows is None
    assert got[3].outcome == "failed_load" and got[3].loaded_rows == 150


def test_ingest_writes_no_file_whose_load_lost_a_record(spark):
    config = dataclasses.replace(PEOPLE, min_rows=100)
    loaded = file_jobs.load_exports(_made_up_files(spark), quality.passes_row_gate(100), config)
    assert loaded.where("file_id = 2 and record_no > 0").isEmpty()  # stopped by the row gate, so never loaded
    out = new_folder(spark, "t-lost")
    got = {r.file_id: r for r in file_jobs.ingest_loaded(loaded.where("file_id != 1 or record_no != 7"), out, config).collect()}
    assert (got[1].outcome, got[1].validated_rows, got[1].loaded_rows, got[1].cleaned_rows) == ("count_mismatch", 150, 149, None)
    assert got[4].outcome == "written" and _file_ids(spark, f"{out}/taskflow/cleaned") == {4}


def test_each_text_is_parsed_once(spark):
    files, admit = _made_up_files(spark), quality.passes_row_gate(100)
    for rows in (csv_text.load_texts(files, PEOPLE.required_columns, admit), csv_text.parse_people_texts(files, PEOPLE.required_columns, admit=admit)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(body") == 1


def test_incremental_ingest_resumes_without_duplicates(spark):
    files = _made_up_files(spark)
    config = dataclasses.replace(PEOPLE, min_rows=100)
    state = new_folder(spark, "t-incr")
    incremental.incremental_file_ingest(spark, files, state, stop_after=1, config=config)
    first = incremental.incremental_file_ingest(spark, files, state, config=config)
    again = incremental.incremental_file_ingest(spark, files, state, config=config)
    assert _rows(first) == _rows(again)
    counts = {r.file_id: r["count"] for r in first.groupBy("file_id").count().collect()}
    assert counts == {1: 150, 4: 150}
    rejected = {r.file_id: r.reason for r in incremental.rejected_files(spark, state).collect()}
    assert set(rejected) == {2, 3} and rejected[3].startswith("missing_columns")


def test_duplicate_deliveries(spark):
    got = [tuple(r) for r in duplicate_file_deliveries(_made_up_files(spark)).collect()]
    assert got == [(4, 1, "people_a.csv", 86407)]


def test_cleaned_by_date_overwrite_resumes(spark):
    root = scale_dir("odd")
    feed = spark.read.parquet(f"{root}/person_updates.parquet")
    state = new_folder(spark, "t-bydate")
    incremental.cleaned_by_date_overwrite(spark, feed, state, window_days=45, stop_after=2)
    table = incremental.cleaned_by_date_overwrite(spark, feed, state, window_days=45)
    again = incremental.cleaned_by_date_overwrite(spark, feed, state, window_days=45)
    want = clean_people(feed.dropDuplicates(["batch_id", "line_no"]))
    assert _rows(table) == _rows(want.select(*table.columns)) == _rows(again)


def test_jobs_on_delivered_files_match_python(spark):
    root = scale_dir("sf0.1")
    files = spark.read.parquet(f"{root}/export_files.parquet")
    full = {r.file_id: r for r in
            file_jobs.full_people_report_job(spark, files, new_folder(spark, "t-full-sf")).collect()}
    ingest = {r.file_id: r for r in
              file_jobs.ingest_people_job(spark, files, new_folder(spark, "t-ingest-sf")).collect()}
    for r in files.collect():
        parsed = py_people(r.file_id, r.body)
        records = py_records(r.body)
        header = records[0] if records else []
        missing = sorted(set(PEOPLE.required_columns) - set(header))
        kept = [p for p in parsed if p[2] is not None and p[4] not in (None, "")]
        got = full[r.file_id]
        assert got.source_rows == len(parsed) == ingest[r.file_id].validated_rows
        assert got.missing_columns == ", ".join(missing)
        if len(parsed) <= 9000:
            assert got.outcome == "failed_row_gate" and got.cleaned_rows is None
            assert ingest[r.file_id].outcome == "failed_row_gate"
            continue
        known = [p[6] for p in kept if p[6] is not None]
        assert got.cleaned_rows == len(kept) == ingest[r.file_id].cleaned_rows
        assert got.avg_popularity == pytest.approx(sum(known) / len(known))
        assert got.outcome == "notify_success"


def test_daily_report_backfill_writes_one_file_per_date(spark):
    root = scale_dir("odd")
    feed = spark.read.parquet(f"{root}/person_updates.parquet")
    out = new_folder(spark, "t-backfill")
    lines = daily_job.backfill_daily_reports(spark, feed, out, created_at="2026-07-01T00:00:00")
    dates = {r.export_date for r in feed.select("export_date").distinct().collect()}
    folders = glob.glob(out + "/export_date=*")
    assert len(folders) == len(dates)
    first = sorted(folders)[0]
    files = glob.glob(first + "/*.txt")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().split("\n")[:-1]
    day = first.rsplit("=", 1)[1]
    want = [r.line for r in lines.where(F.col("export_date") == day).orderBy("line_no").collect()]
    assert text == want and text[0] == "People popularity report"


def test_full_job_rerun_replaces_outputs(spark):
    files = _made_up_files(spark)
    config = dataclasses.replace(PEOPLE, min_rows=100)
    out_root = new_folder(spark, "t-full-rerun")
    file_jobs.full_people_report_job(spark, files, out_root, config)
    file_jobs.full_people_report_job(spark, files.where(F.col("file_id") != 4), out_root, config)
    assert _file_ids(spark, f"{out_root}/cleaned") == {1}
    for name in ("dept_stats", "gender_distribution", "top3_by_dept"):
        assert _file_ids(spark, f"{out_root}/reports/{name}") == {1}
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(out_root + "/final_report/*/*.txt"))
    assert text.count(PEOPLE.labels.title) == 1
