"""Lexical search, exact copies and whitening against SQL and brute force."""

from __future__ import annotations

import os
import re

import duckdb
import numpy as np
import pytest

from marquee.llm import jobs, lexical_search, whitening
from marquee.llm.exact_copies import EXACT_COPIES_SQL, exact_copies
from marquee.llm.lexical_search import RANK_DOCUMENTS_SQL, rank_documents


def _by_sql(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con.execute(sql).fetchall()


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_registered_search_equals_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = _by_sql(root, RANK_DOCUMENTS_SQL)
    assert len(want) > 1000
    assert sorted(_rows(jobs.benchmark_search(spark, root))) == sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_registered_copies_equal_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = _rows(jobs.copied_documents(spark, root))
    assert sorted(got) == sorted(_by_sql(root, EXACT_COPIES_SQL))
    assert any(not r[3] for r in got)


def test_search_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 2)  # several blocks of queries
    monkeypatch.setattr(lexical_search, "CELLS", 20)  # several batches of documents
    docs = spark.createDataFrame(
        [(1, "Red fox, red FOX"), (2, "red fox red fox"), (3, None), (4, ""), (None, "red"), (5, "naïve_été 42"), (6, "the " * 5000 + "fox"),
         (6, "fox")], "doc_id long, text string").selectExpr("*", "'x' as rank", "1 as score", "2 as query")
    asked = spark.createDataFrame([("a", "Red fox"), ("a", "fox"), ("b", "ÉTÉ été naïve"), ("c", None), ("d", "..."), ("e", "absent"), (None, "red 42"),
                                   ("f", "red fox 42")], "item_id string, text string")
    got = {}
    for r in sorted(rank_documents(docs, asked, k=3).collect(), key=lambda r: (str(r.item_id), r["rank"])):
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id))
    assert got == {"a": [(1, 1), (2, 2), (3, 6)], "b": [(1, 5)], None: [(1, 5), (2, 1), (3, 2)], "f": [(1, 5), (2, 1), (3, 2)]}
    assert rank_documents(docs.limit(0), asked).count() == 0
    assert rank_documents(docs, asked.limit(0)).count() == 0


def test_shared_sums_are_complete_and_shared():
    rng = np.random.default_rng(3)
    queries = [sorted(rng.choice(40, size=rng.integers(0, 30), replace=False).tolist()) for _ in range(25)] + [list(range(200))] * 3
    plan = lexical_search.share_sums(queries, 200)
    sums = np.zeros((plan.nodes, 7), dtype=np.int64)
    sums[:200] = rng.integers(0, 100, size=(200, 7))
    want = np.array([sums[q].sum(axis=0) for q in queries])
    assert (lexical_search.combine(plan, sums) == want).all()
    assert len(plan.rest) + plan.nodes - 200 < sum(map(len, queries)) / 2


def test_copies_on_odd_rows(spark):
    texts = {1: "a b", 2: "a  b", 3: "ab", 4: "a\tb ", 5: None, 6: "", 7: " \n", 8: "b" * 300_000, 9: "b" * 299_999 + " b", 10: "a b", 11: "x"}
    rows = [(i, t, "k") for i, t in texts.items()] + [(11, "x", "k"), (None, "x", "k"), (None, "alone", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").selectExpr("*", "1 as digest", "2 as slot")
    got = exact_copies(docs, carry=["digest"]).collect()
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t, _ in rows]
    assert len(got) == len(rows) and {r.digest for r in got} == {1}
    assert sum(r.kept for r in got) == len(set(bare))
    by_id = {r.doc_id: (r.keep_id, r.group_size) for r in got if r.doc_id}
    assert by_id == {1: (2, 4), 2: (2, 4), 3: (2, 4), 4: (2, 4), 5: (7, 3), 6: (7, 3), 7: (7, 3), 8: (9, 2), 9: (9, 2), 10: (10, 1), 11: (11, 3)}
    assert exact_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [
    np.arange(1.0, 9), np.zeros(5), np.ones(6), [0, 1, 2], [3, 3, 3, 1, 1, 0], np.logspace(-12, 3, 20), [5.0],
    np.random.default_rng(5).exponential(size=64)])
def test_eigen_splits_any_spectrum(values):
    n = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))
    a = turn * np.array(values, dtype=float) @ turn.T
    a = (a + a.T) / 2
    found, vectors = whitening.eigen(a)
    size = max(np.linalg.norm(a), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * size, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-14 * size


def test_registered_whitening_equals_numpy(spark, sf001):
    got = jobs.whitened_embeddings(spark, sf001).toPandas()
    raw = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas().set_index("vec_id").embedding
    x = np.floor(np.stack(raw).astype(float) * 64).astype(int) + 1_000_000
    n, s = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))
    assert len(got) == n * 32 and set(got.component) == set(range(1, 33)) and set(got.n) == {n}
    assert got.groupby("vec_id").deviation.first().to_dict() == dict(zip(raw.index, ((n * x - s) ** 2).sum(axis=1)))
    assert got.identity_error.max() < 1e-9
    for k, rows in got.groupby("component"):
        mine = rows.set_index("vec_id").whitened.reindex(raw.index).to_numpy()
        want = (x - s / n) @ vectors[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-6
        assert np.allclose(rows.explained, values[-k] / values.sum(), rtol=1e-9)


def test_whitening_on_odd_rows(spark):
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("-inf"), 1.0, 2.0], [1.0, 2.0]]
    good = [[1.0, 5.0, 2.0], [3.0, 5.0, 1.0], [3.0, 5.0, 1.0], [7.0, 5.0, 9.0]]
    rows = spark.createDataFrame([(i, v, "w") for i, v in enumerate(odd + good)], "vec_id long, v array<double>, whitened string")
    kept = whitening.complete_vectors(rows, "v")
    by = whitening.fit(kept, "v", 3)
    got = {r.vec_id: r.whitened for r in whitening.whiten(kept, "v", by).collect()}
    assert sorted(got) == [6, 7, 8, 9] and got[7][:2] == got[8][:2]
    matrix = np.array(list(got.values()))
    assert np.isnan(matrix[:, 2]).all()  # the second entry never varies
    assert np.allclose(matrix[:, :2].T @ matrix[:, :2] / 4, np.eye(2))
    assert whitening.identity_error(whitening.whiten(kept, "v", by)) < 1e-9
    none = whitening.complete_vectors(rows.limit(0), "v")
    assert whitening.whiten(none, "v", whitening.fit(none, "v", 3)).count() == 0
