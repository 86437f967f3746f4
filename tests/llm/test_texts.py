"""Operators on texts against plain Python versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import language_model, token_counts, word_hashes
from marquee.llm.decontamination import benchmark_matches
from marquee.llm.elias_fano import KeySet
from marquee.llm.line_runs import repeated_runs, without_repeated_runs
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.storage import arrow_uri

SCHEMA = "doc_id long, text string, source string, id string, size string, component_id string"


def docs(spark, texts: dict):
    """Documents with extra columns named like those that operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", "y", "z") for i, t in texts.items()], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


def test_word_hashes_tell_words_apart_in_spans_of_any_size(monkeypatch):
    rng = np.random.default_rng(1)
    letters = list("abAB \t\né.,")
    for span in (5, 64):
        monkeypatch.setattr(word_hashes, "SPAN_BYTES", span)
        known = {}
        for _ in range(150):
            texts = [None if rng.random() < 0.1 else "".join(rng.choice(letters, rng.integers(0, 30))) for _ in range(6)]
            hashes, rows = word_hashes.word_hashes(pa.array(texts, pa.string()))
            for k, text in enumerate(texts):
                own = hashes[rows[k]:rows[k + 1]]
                assert len(own) == len(words(text))
                assert all(known.setdefault(w, h) == h for w, h in zip(words(text), own))
        assert len(set(known.values())) == len(known)


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    texts = {1: None, 2: "", 3: " \n", 4: "one two", 5: "ONE two", 6: "one"}
    for base in range(4):
        text = prose(rng, 60).split()
        for copy in range(12):
            changed = list(text)
            for at in rng.integers(0, 60, copy % 5):
                changed[at] = prose(rng, 1)
            texts[100 * base + 10 + copy] = " ".join(changed)
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := words(t)) else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = docs(spark, texts)
    got = near_duplicates(rows.unionByName(rows.where("doc_id < 12")), words=3, percent=85).collect()
    assert len(got) == len(texts) + rows.where("doc_id < 12").count()
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_duplicates(rows.limit(0)).count() == 0


def test_repeated_runs_equal_all_windows(spark):
    rng = np.random.default_rng(3)
    lines = [prose(rng, int(n)) for n in rng.integers(1, 6, 25)]
    texts = {1: None, 2: ""}
    for doc in range(3, 40):
        start = rng.integers(0, 20)
        own = [prose(rng, 3) for _ in range(3)]
        texts[doc] = "\n".join(own[:1] + lines[start:start + rng.integers(1, 9)] + ["", own[1]] + lines[:rng.integers(0, 5)])
    first, want = {}, {}
    for doc, text in texts.items():
        rows = [(k, x.strip()) for k, x in enumerate((text or "").split("\n")) if x.strip()]
        windows = [(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows) + 1)
                   if sum(len(x.split()) for _, x in rows[a:b]) >= 10]
        for a, b in windows:
            at = first.setdefault(tuple(x for _, x in rows[a:b]), (doc, b))
            if at[0] < doc or a >= at[1]:
                want.setdefault(doc, set()).update(k for k, _ in rows[a:b])
    rows = docs(spark, texts)
    got = {r.doc_id: {k for x in r.runs for k in range(x["first"], x["last"] + 1)} for r in repeated_runs(rows, 10).collect()}
    filled = {d: {k for k, x in enumerate((t or "").split("\n")) if x.strip()} for d, t in texts.items()}
    assert {d: x & filled[d] for d, x in got.items()} == want
    cut = {r.doc_id: r.text for r in without_repeated_runs(rows, 10).collect()}
    for doc, text in texts.items():
        kept = text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in got.get(doc, ()))
        assert cut[doc] == kept
    assert repeated_runs(rows.limit(0)).count() == 0


def test_benchmark_questions_with_other_values(spark):
    # made-up questions
    question = "A train leaves at 9 with Anna aboard and Anna rides 40 km before the train turns back home"
    items = spark.createDataFrame([(1, question), (2, "what is the sum"), (3, "two words"), (4, None)], "item_id long, text string")
    texts = {
        1: f"Some text first. {question} and more.",
        2: "xx " + question.replace("9", "11").replace("Anna", "Berta").replace("40 km", "7 miles"),
        3: question.replace("with Anna", "with Carla").replace("9", "8"),  # two names where the question repeats one
        4: "what is the sum", 5: "two words", 6: None, 7: "", 8: "nothing of the kind is in here at all, whatever one asks",
    }
    got = {(r.doc_id, r.item_id): r.share for r in benchmark_matches(docs(spark, texts), items).collect()}
    assert set(got) - {(3, 1)} == {(1, 1), (2, 1), (4, 2)}
    assert got[1, 1] == 1 > got[2, 1] > got.get((3, 1), 0)
    assert benchmark_matches(docs(spark, texts), items.limit(0)).count() == 0


def test_benchmark_slots_are_consistent_over_the_whole_question(spark):
    ask = ("{0} walks {2} miles from the old mill to the river and rests there for an hour before the rain begins. "
           "Later that day {1} walks the same way back. How far does {1} walk in all?")
    docs = [ask.format("Anna", "Anna", 3), ask.format("Tom", "Tom", 8), ask.format("Tom", "Ben", 8),
            ask.format("Łukasz", "Łukasz", 8) + " " + ask.format("Šimon", "Šimon", 9), ask.format("Ấn", "Ấn", 5)]
    items = spark.createDataFrame([(1, ask.format("Anna", "Anna", 3)), (2, ask.format("Żaneta", "Żaneta", 3))], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in benchmark_matches(rows, items).collect()}
    assert {pair for pair, share in got.items() if share > 0.9} == {(doc, item) for doc in (0, 1, 3, 4) for item in (1, 2)}
    assert got.get((2, 1), 0) < 0.6


def test_benchmark_questions_with_punctuation_at_their_values(spark):
    # made-up questions
    shirts = ("A shirt costs $15 and a hat costs $9. Tom buys 3 shirts and pays with a $100 bill. "
              "How much change does he get?")
    ride = 'A rider called "Anna" covers 40 km. Then the rider "Anna" rests (for 2 hours), and turns back home.'
    items = spark.createDataFrame([(1, shirts), (2, ride)], "item_id long, text string")
    texts = {
        1: shirts.replace("$15", "$22").replace("$9", "$7").replace("3", "4").replace("$100", "$200"),
        2: ride.replace("Anna", "Berta").replace("40 km", "7 miles"),
        3: ride.replace('"', "").replace(",", " -").replace("(", "").replace(")", ""),
    }
    got = {(r.doc_id, r.item_id): r.share for r in benchmark_matches(docs(spark, texts), items).collect()}
    assert set(got) == {(1, 1), (2, 2), (3, 2)} and got[3, 2] == 1


def test_benchmark_questions_with_names_first_or_mostly_numbers(spark):
    # made-up questions
    marbles = ("Anna has 5 red marbles. Anna buys 7 more marbles. Anna gives 3 marbles to Ben. "
               "How many marbles remain?")
    items = spark.createDataFrame([(1, marbles), (2, "Compute 48 * 7 + 96 - 12"), (3, "10 20 30 40 50")],
                                  "item_id long, text string")
    texts = {
        1: marbles.replace("Anna", "Tom"), 2: "Now compute 1,250*3.5 + 8 - 31 by hand",
        3: "Compute 41 / 9 - 90 + 17", 4: "Compute 5 * 5 + 5 - 5", 5: "a row of 11 21 31 41 51 and so on",
        6: "a row of 10 20 30 40 50 and so on",
    }
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs(spark, texts), items).collect()}
    assert got == {(1, 1), (2, 2), (6, 3)}


def test_token_counts_equal_whole_encodings(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    texts = {1: None, 2: "", 3: "a<|endoftext|>b don't  stop", 4: "é ü 12 x" * 30_000, 5: "long " * 40_000}
    got = {r.doc_id: r for r in token_counts.token_counts(docs(spark, texts), path, limit=5).collect()}
    for doc, text in texts.items():
        n = len(whole.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc].n_tokens, got[doc].n_bytes, got[doc].over_limit) == (n, len((text or "").encode()), n > 5)
    cut = "".join(token_counts.parts(texts[5] + "\n\n x", 100))
    assert cut == texts[5] + "\n\n x"


@pytest.mark.parametrize("top", [50, 1 << 40, (1 << 64) - 1])
def test_key_set_searches_like_a_sorted_array(top):
    rng = np.random.default_rng(4)
    for n in (1, 2, 3000):
        keys = np.unique(rng.integers(0, top, n, dtype=np.uint64))
        found = KeySet.of(keys)
        asked = np.concatenate([keys, rng.integers(0, top, 500, dtype=np.uint64)])
        place, equal = found.search(asked)
        assert (found.keys() == keys).all()
        assert (place == np.searchsorted(keys, asked)).all() and (equal == np.isin(asked, keys)).all()


def test_paths_of_shared_stores():
    assert arrow_uri("s3a://bucket/a") == "s3://bucket/a" and arrow_uri("dbfs:/a/b") == "/dbfs/a/b"
    assert arrow_uri("hdfs://host/a") == "hdfs://host/a" and arrow_uri("/a") == "/a"


def test_shards_from_stores_without_maps_are_held_up_to_a_limit(monkeypatch, tmp_path):
    """A store of another class than the local one is read, not mapped."""
    other = pa.fs.SubTreeFileSystem(str(tmp_path), pa.fs.LocalFileSystem())
    monkeypatch.setattr(language_model, "store_of", lambda uri: (other, uri))
    monkeypatch.setattr(language_model, "HELD_BYTES", 1000)
    for k in range(9):
        language_model._save(f"shards/{k}", keys=np.full(50, k))
    for k in (*range(9), 0, 8):
        assert (language_model._load(f"shards/{k}", "keys") == k).all()
        assert sum(x.nbytes for x in language_model._held.values()) <= 1000


def test_log_probabilities_equal_counts(spark):
    rng = np.random.default_rng(5)
    texts = {i: " ".join(rng.choice(["the", "The", "cat", "sat", "on", "a", "mat", str(i)], 30)) for i in range(30)}
    texts |= {30: None, 31: "", 32: "never seen"}
    told = {i: [*words(t), None] for i, t in texts.items()}
    training = [told[i] for i in texts if i % 3]
    single = Counter(w for t in training for w in t)
    pairs = Counter(x for t in training for x in zip([None, *t], t))
    triples = Counter(x for t in training for x in zip([None, *t], t, t[1:]))
    follow, total = Counter(a for a, _ in pairs), sum(single.values())
    follow_pair = Counter(x[:2] for x in triples)

    def p(w):
        return (single[w] + 1) / (total + len(single) + 1)

    def p2(a, w):
        return (pairs[a, w] + follow[a] * p(w)) / (single[a] + follow[a]) if single[a] else p(w)

    def p3(a, b, w):
        left = follow_pair[a, b]
        return (triples[a, b, w] + left * p2(b, w)) / (pairs[a, b] + left) if left else p2(b, w)

    rows = language_model.log_probabilities(docs(spark, texts), F.col("doc_id") % 3 != 0, shard_tokens=40).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = told[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 3 == 0, len(t), total)
        assert r.n_known == sum(single[w] > 0 for w in t)
        assert math.isclose(r.base_score, sum(math.log10(p(w)) for w in t), abs_tol=1e-9)
        own = math.log10(p2(None, t[0])) + sum(math.log10(p3(*x)) for x in zip([None, *t], t, t[1:]))
        assert math.isclose(r.score, own, abs_tol=2 * len(t) / language_model.STEPS)
    alone = language_model.log_probabilities(docs(spark, texts), F.lit(False)).collect()
    assert len(alone) == len(texts) and all(r.score == 0 for r in alone)
