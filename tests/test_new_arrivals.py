"""Maintained tables and file jobs on inputs that grow, fail or leave nothing over."""

from __future__ import annotations

import dataclasses
import glob

from pyspark.sql import functions as F

from marquee.config import PEOPLE
from marquee.plans import daily_job, file_jobs, incremental, snapshots
from marquee.sources import csv_text
from marquee.workspace import new_folder

HEADER = "name,gender,known_for_department,original_name,popularity"


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_rows_arriving_later_in_a_window_are_merged(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/person_updates.parquet")
    part = feed.where("received_at < timestamp '2026-03-10'")
    for job in (snapshots.merge_in_arrival_order, incremental.cleaned_by_date_overwrite):
        state = new_folder(spark, "t-arrivals")
        job(spark, part, state)
        grown = job(spark, feed, state)
        at_once = job(spark, feed, new_folder(spark, "t-at-once"))
        assert _rows(grown) == _rows(at_once)


def _files(spark, *bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "file_id bigint, body string").withColumn(
        "received_at", F.timestamp_seconds(F.lit(1_700_000_000)))


def test_file_jobs_without_surviving_rows(spark):
    config = dataclasses.replace(PEOPLE, min_rows=1)
    # made-up exports: every row of the first lacks a department; the second fails the row gate
    empty = "\n".join([HEADER, "A,1,,A,1.0", "B,1,,B,2.0"])
    good = "\n".join([HEADER, "A,1,Acting,A,1.0", "B,1,Acting,B,2.0"])
    root = new_folder(spark, "t-full")
    row = file_jobs.full_people_report_job(spark, _files(spark, empty), root, config).first()
    assert (row.cleaned_rows, row.avg_popularity, row.outcome) == (0, 0.0, "notify_warning")
    assert file_jobs.full_people_report_job(spark, _files(spark, good), root, config).first().cleaned_rows == 2
    row = file_jobs.full_people_report_job(spark, _files(spark, HEADER), root, config).first()
    assert row.outcome == "failed_row_gate"
    schema = "name string, file_id bigint"
    assert spark.read.schema(schema).parquet(daily_job.JobPaths(root).cleaned).count() == 0

    row = file_jobs.ingest_people_job(spark, _files(spark, empty), new_folder(spark, "t-ingest"), config).first()
    assert (row.validated_rows, row.loaded_rows, row.cleaned_rows, row.outcome) == (2, 2, 0, "written")
    table = incremental.incremental_file_ingest(spark, _files(spark, empty), new_folder(spark, "t-inc"), config=config)
    assert dict(table.dtypes)["file_id"] == "bigint" and table.count() == 0


def test_backlog_of_exports_is_ingested_in_few_steps(spark):
    config = dataclasses.replace(PEOPLE, min_rows=1)
    # made-up exports, one a day for 20 days; every fifth fails the row gate
    bodies = ["\n".join([HEADER, *(f"N{k},1,Acting,N{k},1.0" for k in range(1 if i % 5 == 0 else 3))]) for i in range(20)]
    files = _files(spark, *bodies).withColumn("received_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("file_id") * 86_400))
    state = new_folder(spark, "t-backlog")
    part = incremental.incremental_file_ingest(spark, files, state, stop_after=3, config=config)
    assert {r.file_id for r in part.collect()} == {1, 2}
    before = len(glob.glob(f"{state}/verdicts-*"))
    table = incremental.incremental_file_ingest(spark, files, state, config=config)
    assert len(glob.glob(f"{state}/verdicts-*")) - before <= incremental.BACKLOG_STEPS < 17
    assert sorted((r.file_id, r.record_no) for r in table.collect()) == [(i, k) for i in range(20) if i % 5 for k in (1, 2, 3)]
    assert {r.file_id for r in incremental.rejected_files(spark, state).collect()} == {0, 5, 10, 15}
    assert spark.read.parquet(f"{state}/ledger").count() == 20


def test_quarantine_without_rejected_rows(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/person_updates.parquet")
    good = feed.where("name is not null and known_for_department <> ''")
    paths = daily_job.JobPaths(new_folder(spark, "t-quarantine"))
    daily_job.write_quarantine_split(good, paths)
    assert daily_job.rejected_rows(spark, paths, good.schema).count() == 0


def test_quotes_inside_fields_and_numbers_with_units(spark):
    # made-up export with quotes that open no quoted field
    body = "\n".join([HEADER, 'Dwayne "The Rock" J,2,Acting,"D, ""R"" J",12d', 'B 5" nail,1,Sound,B,3.5', 'C,1,Sound,"C"x,1e2'])
    got = csv_text.parse_people_texts(_files(spark, body), PEOPLE.required_columns).orderBy("record_no").collect()
    assert [(r.name, r.original_name, r.popularity) for r in got] == [
        ('Dwayne "The Rock" J', 'D, "R" J', None), ('B 5" nail', "B", 3.5), ("C", "Cx", 100.0)]
