"""Property test: any text written by a standard CSV writer parses back field for field."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.sources import csv_text
from tests.python_csv import py_records

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tÉ中0.-') + ["x"]), max_size=12)
ROW = st.lists(FIELD, min_size=1, max_size=5)


def _render(header, rows, crlf, bom, blank_after):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(header)
    for i, row in enumerate(rows):
        writer.writerow(row)
        if i in blank_after:
            out.write("   \r\n" if crlf else "\n")
    return ("﻿" if bom else "") + out.getvalue()


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(header=st.lists(st.sampled_from(["name", "gender", "popularity", "Name", "x y"]),
                       min_size=1, max_size=4, unique=True),
       rows=st.lists(ROW, max_size=6), crlf=st.booleans(), bom=st.booleans(),
       blank_after=st.sets(st.integers(0, 5)))
def test_written_csv_reads_back(spark, header, rows, crlf, bom, blank_after):
    # rows whose only field is empty or white space are blank lines to both readers
    rows = [r for r in rows if not (len(r) == 1 and r[0].strip() == "")]
    text = _render(header, rows, crlf, bom, blank_after)
    df = spark.createDataFrame([(1, text)], "file_id bigint, body string")
    got = [list(r.values) for r in csv_text.header_and_rows(df).orderBy("record_no").collect()]
    outline = csv_text.file_outline(df).first()
    want = py_records(text)
    assert list(outline.header) == want[0]
    assert got == want[1:]
    assert outline.data_records == len(want) - 1
