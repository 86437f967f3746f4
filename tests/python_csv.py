"""Brute-force CSV reading of file texts with Python's csv module, for comparison."""

from __future__ import annotations

import csv
import io

REQUIRED = ("name", "gender", "known_for_department", "original_name", "popularity")


def py_records(body: str) -> list[list[str]]:
    text = body[1:] if body.startswith("﻿") else body
    out = []
    for row in csv.reader(io.StringIO(text, newline="")):
        if not row or (len(row) == 1 and row[0].strip() == ""):
            continue
        out.append(row)
    return out


def _int(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def _float(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def py_people(file_id: int, body: str) -> list[tuple]:
    recs = py_records(body)
    if not recs:
        return []
    header, data = recs[0], recs[1:]
    out = []
    for i, rec in enumerate(data, start=1):
        vals = {}
        for name in REQUIRED:
            pos = header.index(name) if name in header else -1
            v = rec[pos] if 0 <= pos < len(rec) else None
            vals[name] = None if v == "" else v
        out.append((file_id, i, vals["name"], _int(vals["gender"]),
                    vals["known_for_department"], vals["original_name"],
                    _float(vals["popularity"])))
    return out
