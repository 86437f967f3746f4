"""Streaming queries on a small made-up landing folder: restarts, duplicates, late rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import time

from pyspark.sql import functions as F

from marquee.operators.cleaning import clean_people
from marquee.operators.feed import latest_records
from marquee.streaming import feed_stream as fs
from marquee.workspace import new_folder

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _row(pid, name, dept, pop, upd_h, rec_h, batch, line):
    return (pid, name, 1, dept, name, pop, (T0 + dt.timedelta(hours=upd_h)).date(),
            T0 + dt.timedelta(hours=upd_h), T0 + dt.timedelta(hours=rec_h), batch, line)


# made-up feed rows in three arrival files; file 3 re-delivers batch 2 and holds a row
# that arrives 30 hours after its event
FILES = [
    [_row(1, "Ana", "Acting", 45.0, 0.1, 0.2, 1, 1), _row(2, "Bo", "", 5.0, 0.3, 0.4, 1, 2),
     _row(3, None, "Sound", 1.0, 0.5, 0.6, 1, 3)],
    [_row(1, "Ana", "Acting", 12.0, 1.1, 1.2, 2, 1), _row(4, "Cy", "Art", None, 1.3, 1.4, 2, 2)],
    [_row(1, "Ana", "Acting", 12.0, 1.1, 1.2, 2, 1), _row(4, "Cy", "Art", None, 1.3, 1.4, 2, 2),
     _row(5, "Di", "Art", 30.0, 2.0, 32.0, 3, 1), _row(1, "Ana", "Acting", 99.0, 0.0, 33.0, 3, 2)],
]


def _land(spark, landing, i):
    spark.createDataFrame(FILES[i], fs.FEED_SCHEMA).coalesce(1) \
         .write.mode("overwrite").parquet(f"{landing}/arrivals-{i}")


def _plain(rows):
    return sorted(tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r)
                  for r in rows)


def test_clean_ingest_restarts_without_loss_or_duplicates(spark):
    landing = new_folder(spark, "t-landing")
    sink, ckpt = new_folder(spark, "t-sink"), new_folder(spark, "t-ckpt")
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    fs.run_clean_ingest(spark, landing + "/*", sink, ckpt)
    _land(spark, landing, 2)
    fs.run_clean_ingest(spark, landing + "/*", sink, ckpt)
    fs.run_clean_ingest(spark, landing + "/*", sink, ckpt)
    got = fs.cleaned_table(spark, sink)
    everything = spark.createDataFrame([r for f in FILES for r in f], fs.FEED_SCHEMA)
    want = clean_people(everything.dropDuplicates(["batch_id", "line_no"]))
    assert _plain(got.select(*want.columns).collect()) == _plain(want.collect())


def test_each_arrival_is_cleaned_once(spark, monkeypatch):
    landing, sink, ckpt = (new_folder(spark, "t-once") for _ in range(3))
    cleaned = spark.sparkContext.accumulator(0)

    def count(line_no):
        cleaned.add(1)
        return True

    counted = F.udf(count, "boolean").asNondeterministic()
    monkeypatch.setattr(fs, "clean_people", lambda rows, config: clean_people(rows, config).where(counted("line_no")))
    for i in range(3):
        _land(spark, landing, i)
        fs.run_clean_ingest(spark, landing + "/*", sink, ckpt)
    # one, two and four rows of the arrivals have a name and a department; two of the last came before
    assert cleaned.value == 7
    assert fs.cleaned_table(spark, sink).count() == 5


def test_upserts_and_windows_match_batch_results(spark):
    landing = new_folder(spark, "t-landing")
    for i in range(3):
        _land(spark, landing, i)
    source = landing + "/*"
    everything = spark.createDataFrame([r for f in FILES for r in f], fs.FEED_SCHEMA)

    table, ckpt = new_folder(spark, "t-latest"), new_folder(spark, "t-ckpt")
    fs.run_latest_person(spark, source, table, ckpt)
    fs.run_latest_person(spark, source, table, ckpt)
    got = fs.latest_person_result(spark, table)
    assert _plain(got.collect()) == _plain(latest_records(everything).collect())
    # the late row (event hour 0, arrived last) never replaced Ana's newer record
    assert {r.person_id: r.popularity for r in got.collect()}[1] == 12.0

    cleaned, ckpt3 = new_folder(spark, "t-cleaned"), new_folder(spark, "t-ckpt")
    fs.run_clean_ingest(spark, source, cleaned, ckpt3)

    stats_root, ckpt2 = new_folder(spark, "t-stats"), new_folder(spark, "t-ckpt")
    fs.run_dept_stats(spark, cleaned, stats_root, ckpt2)
    stats = {r.known_for_department: (r.person_count, r.popularity_count)
             for r in fs.dept_stats_result(spark, stats_root).collect()}
    assert stats == {"Acting": (3, 3), "Art": (2, 1)}

    hourly, ckpt4 = new_folder(spark, "t-hourly"), new_folder(spark, "t-ckpt")
    fs.run_hourly_dept_counts(spark, cleaned, hourly, ckpt4)
    windows = {(r.window_start, r.known_for_department): r.person_count
               for r in fs.hourly_dept_counts_result(spark, hourly).collect()}
    assert windows[(T0, "Acting")] == 2          # the late row still counts
    assert windows[(T0 + dt.timedelta(hours=1), "Art")] == 1
    assert sum(windows.values()) == 5

    late, ckpt5 = new_folder(spark, "t-late"), new_folder(spark, "t-ckpt")
    fs.run_late_drop_counts(spark, cleaned, late, ckpt5)
    closed = spark.read.parquet(late)
    assert closed.where(F.col("rows") <= 0).count() == 0


def test_late_drop_counts_drop_rows_after_their_window_closed(spark):
    # made-up arrivals: events move to hour 10, then a row for hour 0 arrives late
    files = [
        [_row(1, "Ana", "Acting", 5.0, 0.2, 0.3, 1, 1), _row(2, "Bo", "Acting", 5.0, 0.4, 0.5, 1, 2)],
        [_row(3, "Cy", "Acting", 5.0, 10.0, 10.1, 2, 1)],
        [_row(4, "Di", "Acting", 5.0, 0.6, 10.5, 3, 1), _row(5, "Ed", "Acting", 5.0, 12.5, 12.6, 3, 2)],
        [_row(6, "Fa", "Acting", 5.0, 14.0, 14.1, 4, 1)],
    ]
    landing = new_folder(spark, "t-landing-late")
    cleaned, ckpt = new_folder(spark, "t-cleaned-late"), new_folder(spark, "t-ckpt")
    sink, ckpt2 = new_folder(spark, "t-late-sink"), new_folder(spark, "t-ckpt")
    # each arrival is ingested and then consumed downstream before the next one lands
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, fs.FEED_SCHEMA).coalesce(1) \
             .write.mode("overwrite").parquet(f"{landing}/arrivals-{i}")
        fs.run_clean_ingest(spark, landing + "/*", cleaned, ckpt)
        fs.run_late_drop_counts(spark, cleaned, sink, ckpt2)
    closed = {r.window_start: r.rows for r in spark.read.parquet(sink).collect()}
    # hour 0 closed before Di's row arrived, so only Ana and Bo count
    assert closed[T0] == 2
    assert closed[T0 + dt.timedelta(hours=10)] == 1


def test_latest_person_resumes_and_rewrites_only_touched_partitions(spark):
    landing, table, ckpt = (new_folder(spark, "t-latest-resume") for _ in range(3))
    seen = []
    for i in range(3):
        _land(spark, landing, i)
        seen += FILES[i]
        fs.run_latest_person(spark, landing + "/*", table, ckpt, partitions=2)
        got = fs.latest_person_result(spark, table)
        assert _plain(got.collect()) == _plain(latest_records(spark.createDataFrame(seen, fs.FEED_SCHEMA)).collect())
    files = {p for p in glob.glob(f"{table}/bucket=*/*.parquet")}
    new = spark.createDataFrame([(1, "Ana", 7)], "person_id long, name string, bucket int")
    fs.upsert(table, new.selectExpr("person_id", "name", f"pmod(hash(person_id), {fs.BUCKETS}) as bucket"), ("person_id",), "bucket")
    assert len(files - set(glob.glob(f"{table}/bucket=*/*.parquet"))) == 1


def test_late_drop_counts_take_a_backlog_step_by_step(spark):
    cleaned = new_folder(spark, "t-backlog")
    # made-up steps: a row for hour 0 comes after events of hour 5
    for i, hours in enumerate([[0.1, 0.2], [5.0], [6.0], [0.3, 9.0], [12.0], [13.0]]):
        rows = [_row(i, "Ana", "Acting", 5.0, h, h, i, k) for k, h in enumerate(hours)]
        clean_people(spark.createDataFrame(rows, fs.FEED_SCHEMA)).coalesce(1).write.parquet(f"{cleaned}/batch-{i}")
        time.sleep(0.05)  # files are taken by age
    counts = {}
    for files in (1, None):
        sink, ckpt = new_folder(spark, "t-backlog-sink"), new_folder(spark, "t-ckpt")
        fs.run_late_drop_counts(spark, cleaned, sink, ckpt, partitions=2, files_per_trigger=files)
        counts[files] = {r.window_start: r.rows for r in spark.read.parquet(sink).collect()}[T0]
    assert counts == {1: 2, None: 3}


def test_dept_stats_resume_from_checkpoint(spark):
    landing = new_folder(spark, "t-landing-stats")
    table, ckpt = new_folder(spark, "t-stats-resume"), new_folder(spark, "t-ckpt")
    cleaned, ckpt2 = new_folder(spark, "t-cleaned-stats"), new_folder(spark, "t-ckpt")
    for i in range(3):
        _land(spark, landing, i)
        fs.run_clean_ingest(spark, landing + "/*", cleaned, ckpt2)
        fs.run_dept_stats(spark, cleaned, table, ckpt)
    got = {r.known_for_department: (r.person_count, r.popularity_count, r.avg_popularity)
           for r in fs.dept_stats_result(spark, table).collect()}
    assert got == {"Acting": (3, 3, (45.0 + 12.0 + 99.0) / 3), "Art": (2, 1, 30.0)}


def test_results_do_not_depend_on_the_number_of_files(spark):
    # made-up feed: 120 hourly rows; the second arrival lands out of order and repeats old rows
    rows = [_row(k, "Ana", "Art" if k % 3 else "Sound", float(k), k, k + 0.5, k // 10, k % 10)
            for k in range(120)]
    second = rows[:20] + rows[60:][::-1]
    results = []
    for files in (1, 3, 60):
        landing, cleaned = new_folder(spark, "t-landing"), new_folder(spark, "t-cleaned")
        hourly, ckpt, ckpt2 = (new_folder(spark, "t-files") for _ in range(3))
        for name, part in (("first", rows[:60]), ("second", second)):
            (spark.createDataFrame(part, fs.FEED_SCHEMA).repartition(files)
             .write.parquet(f"{landing}/{name}"))
            fs.run_clean_ingest(spark, landing + "/*", cleaned, ckpt)
            fs.run_hourly_dept_counts(spark, cleaned, hourly, ckpt2, partitions=2)
        kept = fs.cleaned_table(spark, cleaned).select("person_id").collect()
        assert sorted(r.person_id for r in kept) == list(range(120))
        results.append(_plain(fs.hourly_dept_counts_result(spark, hourly).collect()))
    assert len(results[0]) == 120 and results[0] == results[1] == results[2]


def test_an_interrupted_write_is_replaced(spark):
    landing, cleaned, ckpt = (new_folder(spark, "t-interrupted") for _ in range(3))
    _land(spark, landing, 0)
    part = clean_people(spark.createDataFrame(FILES[0], fs.FEED_SCHEMA))
    (part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{cleaned}/batch-000000000"))
    fs.run_clean_ingest(spark, landing + "/*", cleaned, ckpt)
    assert _plain(fs.cleaned_table(spark, cleaned).select(*part.columns).collect()) == _plain(part.collect())
