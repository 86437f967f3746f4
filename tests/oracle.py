"""Compare a Spark result with DuckDB SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = ("person_updates", "export_files", "id_redirects", "gender_codes", "events")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEED_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _plain(v):
    """numpy / pandas scalars and arrays to plain Python values."""
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if v is pd.NaT:
        return None
    return v


def _norm(v):
    v = _plain(v)
    if v is None:
        return ("0null",)
    if isinstance(v, bool):
        return ("5bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, (list, tuple)):
        return ("3seq", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("4ts", ts.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("2num", float(v))
    return ("6str", str(v))


def _rows(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in rec) for rec in rows)


def assert_same_rows(df, root: str, sql: str, float_tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows (floats to ``float_tol``)."""
    got = [tuple(r) for r in df.collect()]
    columns, want = duckdb_rows(root, sql)
    assert df.columns == columns, (df.columns, columns)
    assert len(got) == len(want), (len(got), len(want))
    a, b = _rows(got), _rows(want)
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, float_tol)]
    assert not mismatches, mismatches[:3]


def _close(x, y, tol) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u[0] != v[0]:
            return False
        if u[0] == "2num":
            if not math.isclose(u[1], v[1], rel_tol=tol, abs_tol=tol):
                return False
        elif u[0] == "3seq":
            if not _close(u[1], v[1], tol):
                return False
        elif u != v:
            return False
    return True
