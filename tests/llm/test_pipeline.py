"""The registered corpus jobs and the stages of the pipeline, on small made-up tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from marquee.llm import jobs
from marquee.workspace import new_folder

RNG = np.random.default_rng(11)
VOCABULARY = ["".join(RNG.choice(list("abcdefghijklmnop"), 5)) for _ in range(3000)]


def _words(n: int) -> list[str]:
    return RNG.choice(VOCABULARY, n).tolist()


def _folder(spark, **tables) -> str:
    root = new_folder(spark, "t-corpus")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_near_duplicates_link_at_85_percent_of_three_word_shingles(spark):
    base = _words(202)  # 200 shingles
    rows = [(1, base), (2, base[:-16] + _words(16)), (3, base[:-17] + _words(17)), (4, _words(30))]
    root = _folder(spark, documents=([(i, " ".join(w)) for i, w in rows], "doc_id long, text string"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_documents(spark, root).collect()}
    # 184 of 216 shingles are 85.2%, 183 of 217 are 84.3%
    assert got == {1: (200, 1, True), 2: (200, 1, False), 3: (200, 3, True), 4: (28, 4, True)}


def test_token_limit_and_quality_threshold(spark, monkeypatch):
    root = _folder(spark, documents=([(1, "a " * 1023 + "a"), (2, "a " * 1024 + "a"), (3, None)], "doc_id long, text string"),
                   labels=([(1, 1)], "doc_id long, quality int"))
    got = {r.doc_id: (r.n_tokens > 1024, r.over_limit) for r in jobs.document_token_counts(spark, root).collect()}
    assert all(a == b for a, b in got.values()) and got[2][1] and not got[3][1]
    scores = spark.createDataFrame([(1, 0.7), (2, 0.6999), (3, 0.0)], "doc_id long, score double")
    monkeypatch.setattr(jobs, "quality_scores", lambda *_: scores)
    got = {r.doc_id: (r.held_out, r.predicted) for r in jobs.document_quality(spark, root).collect()}
    assert got == {i: (zlib.crc32(str(i).encode()) % 4 == 2, int(i == 1)) for i in (1, 2, 3)}


SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copies string, taken string, removed_runs string, score string, "
          "kept string, share string")


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *"uvwxyz") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark):
    passage = "\n".join(" ".join(_words(12)) for _ in range(6))
    copy = _words(300)
    question = "Łukasz walks 15 km to the lake with Anna and then walks back home while Anna waits for him there"
    rows = [(i, " ".join(_words(80)), "ab"[i % 2]) for i in range(20)]
    rows += [(20, "start\n" + passage, "a"), (21, "other start\n" + passage, "a"), (22, passage, "b")]
    rows += [(23, " ".join(copy), "a"), (24, " ".join(copy[:-3] + _words(3)), "b"), (24, " ".join(copy[:-3]), "b"), (None, "no id", "a"), (None, "no id", "a"), (26, None, None)]
    rows += [(27, question.replace("15", "40").replace("Łukasz", "Šimon") + ". " + " ".join(_words(50)), "b")]
    root = _folder(spark, benchmark=([(1, question), (2, None)], "item_id long, text string"),
                   labels=([(i, i % 2) for i in range(20)], "doc_id long, quality int"))
    return root, rows


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_stand_empty_tables(spark, corpus, name, stage):
    root, rows = corpus
    docs = _docs(spark, rows)
    found = stage(spark, docs, root)
    more = ["copies", "taken"] if name == "mix" else []
    assert sorted(found.columns) == sorted({*docs.columns, *more})
    assert 0 < found.count() <= len(rows)
    assert stage(spark, docs.limit(0), root).count() == 0


def test_stage_decisions_take_effect(spark, corpus):
    root, rows = corpus
    docs = _docs(spark, rows)
    lines = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, root).collect() if r.doc_id is not None}
    assert lines[20].text == dict((i, t) for i, t, _ in rows)[20] and lines[21].text == "other start" and 22 not in lines
    assert lines[21].n_chars == len("other start")
    near = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, root).collect()]
    assert 23 in near and 24 not in near and near.count(None) == 2
    clean = [r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, root).collect()]
    assert len(clean) == len(rows) - 1 and 27 not in clean


def test_mix_draws_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "w " * 9, "a")] * 30 + [(5, "w " * 7, "a")] * 30 + [(i, "w " * 10, "a") for i in range(10, 40)]
    docs = _docs(spark, rows)
    drawn = corpus_pipeline.mix(spark, docs, "").collect()
    size = 30 * (9 + 7 + 10)
    # one source: it gives 1.5 times its words
    assert abs(sum(r.taken for r in drawn) - 1.5 * size) < 20 and all(r.copies in (1, 2) for r in drawn)
    assert {r.copies for r in drawn if r.doc_id is None} == {1, 2} == {r.copies for r in drawn if r.doc_id == 5}
