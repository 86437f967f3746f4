"""The in-column CSV parser against Python's csv module, on odd made-up texts and the
delivered export files."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marquee.plans import file_jobs
from marquee.sources import csv_text
from tests.conftest import scale_dir
from tests.python_csv import REQUIRED, py_people, py_records

# Made-up file texts covering the dialect: BOM, CRLF, quoted commas, doubled quotes,
# quoted line breaks, blank and white-space-only lines, short and long records, n/a.
ODD_TEXTS = [
    (1, '﻿name,gender,popularity,known_for_department,original_name\r\n'
        '"x ""y"", z",1,2.5,Acting,X\r\n\r\n   \r\n"multi\r\nline",9,n/a,Sound,\r\n'
        'short\r\nlong,1,2,Art,O,extra,more\r\n'),
    (2, "name,gender\n"),
    (3, ""),
    (4, "gender,popularity,original_name,name,known_for_department\n2,0.5,B,A,Writing"),
    (5, "Name,gender,known_for_department ,original_name,popularity\nA,1,Acting,A,1.0\n"),
    (6, 'name,gender,known_for_department,original_name,popularity\n"",,"",,\n\t\n"a,b",3,"c",,7\n'),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b)
    return a == b


def _check(rows, expected):
    assert len(rows) == len(expected)
    for x, y in zip(sorted(rows, key=lambda r: (r[0], r[1])), sorted(expected, key=lambda r: (r[0], r[1]))):
        assert all(_same(u, v) for u, v in zip(x, y)), (x, y)


def test_odd_texts(spark):
    df = spark.createDataFrame(ODD_TEXTS, "file_id bigint, body string")
    got = [tuple(r) for r in csv_text.parse_people_texts(df, REQUIRED).collect()]
    want = [row for fid, body in ODD_TEXTS for row in py_people(fid, body)]
    _check(got, want)
    outline = {r.file_id: (list(r.header), r.data_records)
               for r in csv_text.file_outline(df).collect()}
    for fid, body in ODD_TEXTS:
        recs = py_records(body)
        assert outline[fid] == ((recs[0] if recs else []), max(len(recs) - 1, 0))


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_export_files_match_python_csv(spark, scale):
    root = scale_dir(scale)
    files = spark.read.parquet(f"{root}/export_files.parquet")
    want = [row for r in files.collect() for row in py_people(r.file_id, r.body)]
    got = [tuple(r) for r in file_jobs.run_csv_export_scan(spark, root).collect()]
    _check(got, want)


def test_read_csv_texts_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_text.read_csv_texts(spark, str(tmp_path / "absent.csv"))


def test_read_csv_files_from_storage(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text(ODD_TEXTS[0][1], encoding="utf-8")
    texts = csv_text.read_csv_texts(spark, str(path)).withColumn("file_id", F.lit(1).cast("bigint"))
    got = [tuple(r) for r in csv_text.parse_people_texts(texts, REQUIRED).collect()]
    _check(got, py_people(1, ODD_TEXTS[0][1]))


def test_splittable_reader_binds_by_name(spark, tmp_path):
    # made-up export with reordered and extra columns, a quoted comma and a bad score
    path = tmp_path / "big.csv"
    path.write_text('id,popularity,name,gender,known_for_department\n'
                    '1,2.5,"Doe, Jo",1,Acting\n2,n/a,Ann,x,Sound\n', encoding="utf-8")
    df = csv_text.read_csv_splittable(spark, str(path), REQUIRED)
    rows = sorted(tuple(r) for r in df.collect())
    assert df.columns == list(REQUIRED)
    assert rows == [("Ann", None, "Sound", None, None), ("Doe, Jo", 1, "Acting", None, 2.5)]
    with pytest.raises(FileNotFoundError):
        csv_text.read_csv_splittable(spark, str(tmp_path / "absent.csv"), REQUIRED)


def test_pathological_texts(spark):
    # made-up texts: thousands of doubled quotes in one field, a long quoted field full
    # of line breaks, and a file of many records
    quotes = '"' + '""'.join(["x"] * 2000) + '"'
    breaks = '"' + ("ab\ncd," * 5000) + '"'
    many = ("name,gender,known_for_department,original_name,popularity\n"
            + "".join(f"N{i},1,Acting,O{i},{i}.5\n" for i in range(20000)))
    texts = [(1, "name,popularity\n" + quotes + ",1.0\n"),
             (2, "name,popularity\r\n" + breaks + ",2.0\r\n"), (3, many)]
    df = spark.createDataFrame(texts, "file_id bigint, body string")
    got = [tuple(r) for r in csv_text.parse_people_texts(df, REQUIRED).collect()]
    _check(got, [row for fid, body in texts for row in py_people(fid, body)])
