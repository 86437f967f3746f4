"""The daily job on one large CSV export."""

from __future__ import annotations

import dataclasses

from marquee.config import PEOPLE
from marquee.plans.large_export import large_export_job
from marquee.sources.csv_text import read_csv_splittable

HEAD = "id,name,gender,known_for_department,original_name,popularity,note\n"
CONFIG = dataclasses.replace(PEOPLE, min_rows=2)


def test_outputs_keep_extra_columns_and_are_replaced(spark, tmp_path):
    # made-up exports
    export, out = tmp_path / "people.csv", str(tmp_path / "out")
    export.write_text(HEAD + '1," Ann ""A"" Lee",1,Art,,50.5,x\\\n2,"Bo, Jr",9,Art,Bo,n/a,\n3,"",1,Art,C,1,z\n',
                      encoding="utf-8")
    people = large_export_job(spark, str(export), out, {"id": "bigint"}, CONFIG, "2026-01-01T00:00:00")
    want = {(1, ' Ann "A" Lee', 1, "Art", None, 50.5, "x\\", "Female", "A-list"),
            (2, "Bo, Jr", 9, "Art", "Bo", None, None, "Unknown", "Unknown")}
    assert {tuple(r) for r in people.collect()} == want
    top = spark.read.parquet(f"{out}/reports/top3_by_dept")
    assert {(r.id, r.note, r.row_number) for r in top.collect()} == {(1, "x\\", 1), (2, None, 2)}
    assert spark.read.parquet(f"{out}/partitioned").count() == 2
    assert "WARNING" in spark.read.text(f"{out}/status").first().value

    export.write_text(HEAD + "".join(f"{i},P{i},2,Crew,P{i},1.0,\n" for i in range(200)), encoding="utf-8")
    assert large_export_job(spark, str(export), out, {"id": "bigint"}, CONFIG).count() == 200
    assert [r.known_for_department for r in spark.read.parquet(f"{out}/reports/dept_stats").collect()] == ["Crew"]
    assert {r.known_for_department for r in spark.read.parquet(f"{out}/partitioned").collect()} == {"Crew"}
    assert "200" in spark.read.text(f"{out}/status").first().value


def test_a_failed_gate_writes_nothing(spark, tmp_path):
    # made-up exports: too few records, then a missing column
    short, narrow, out = tmp_path / "short.csv", tmp_path / "narrow.csv", tmp_path / "out"
    short.write_text(HEAD + "1,Ann,1,Art,Ann,1.0,\n", encoding="utf-8")
    narrow.write_text("name,gender\n" + "Ann,1\n" * 5, encoding="utf-8")
    assert large_export_job(spark, str(short), str(out), config=CONFIG).collect() == []
    assert large_export_job(spark, str(narrow), str(out), config=CONFIG).collect() == []
    assert not out.exists()


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    # made-up export
    export = tmp_path / "large.csv"
    export.write_text(HEAD + "".join(f"{i},P{i},2,Crew,P{i},1.0,\n" for i in range(300_000)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        rows = read_csv_splittable(spark, str(export))
        assert rows.rdd.getNumPartitions() > 4
        assert rows.count() == 300_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
