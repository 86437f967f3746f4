"""Rank documents for many queries at once by the words they share.

Queries repeat each other's words, so their sums are shared: pairs of terms that
several queries hold become one partial sum, pairs of such sums another, and so on. For each
batch of documents every partial sum is computed once, level by level, and each query adds
up the few that are left to it. Documents are read in one pass that keeps only counts of query terms;
tasks pass on no more than the best ``k`` documents of each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import written
from marquee.llm.word_hashes import hash_words, slices, utf8
from marquee.workspace import new_folder

#: Bytes that part terms: all of ASCII but letters and digits.
GAPS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Queries evaluated together; more are taken in blocks of about this many.
BLOCK = 1000
#: Terms of a query among which shared pairs are sought; longer queries are taken in parts.
PART = 64
#: Numbers that a task holds for a batch of documents.
CELLS = 1 << 22
SPAN_BYTES = 1 << 22


@dataclass(frozen=True)
class SharedSums:
    """How to sum up terms for all queries.

    Nodes ``0 .. terms - 1`` are the terms. Each level adds nodes, each the sum of two
    earlier ones. Query ``q`` is the sum of the nodes ``rest[starts[q]:starts[q + 1]]``.
    """

    terms: int
    levels: list[np.ndarray]
    rest: np.ndarray
    starts: np.ndarray

    @property
    def nodes(self) -> int:
        return self.terms + sum(len(level) for level in self.levels)


def share_sums(queries: list[list[int]], terms: int) -> SharedSums:
    """Find sets of terms that several queries share, from pairs up.

    ``queries`` lists the terms of each, by number. Each round joins the pairs of nodes that
    most queries hold, each node in one pair at most, until no two queries share a pair.
    """
    frequency = Counter(term for query in queries for term in query)
    parts, owners = [], []
    for q, query in enumerate(queries):
        ordered = sorted(query, key=lambda term: (-frequency[term], term))
        for k in range(0, len(ordered), PART):
            parts.append(set(ordered[k:k + PART]))
            owners.append(q)
    levels, free = [], terms
    while True:
        held = Counter(pair for part in parts for pair in combinations(sorted(part), 2))
        joined, used = {}, set()
        for pair, count in sorted(held.items(), key=lambda x: (-x[1], x[0])):
            if count < 2:
                break
            if used.isdisjoint(pair):
                joined[pair] = free + len(joined)
                used.update(pair)
        if not joined:
            break
        partner = {a: (b, node) for (a, b), node in joined.items()}
        for part in parts:
            for a in sorted(part & partner.keys()):
                b, node = partner[a]
                if b in part:
                    part -= {a, b}
                    part.add(node)
        levels.append(np.array(list(joined)))
        free += len(joined)
    left: list[list[int]] = [[] for _ in queries]
    for q, part in zip(owners, parts):
        left[q] += sorted(part)
    return SharedSums(terms, levels, np.array([node for nodes in left for node in nodes], dtype=np.int64),
                      np.cumsum([0, *map(len, left)]))


def combine(plan: SharedSums, sums: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) for a batch of documents (columns). The first rows of ``sums`` hold
    what each term adds to each document; the others are filled here."""
    at = plan.terms
    for level in plan.levels:
        np.add(sums[level[:, 0]], sums[level[:, 1]], out=sums[at:at + len(level)])
        at += len(level)
    scores = np.zeros((len(plan.starts) - 1, sums.shape[1]), dtype=np.int64)
    some = np.flatnonzero(np.diff(plan.starts))
    if len(some):
        scores[some] = np.add.reduceat(sums[plan.rest], plan.starts[some], axis=0)
    return scores


def _terms_of(rows: DataFrame) -> DataFrame:
    """``id, term`` for each different term of the rows ``id, text``, terms as numbers."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            hashes, at, _ = hash_words(*utf8(part.column(1)), GAPS)
            terms = pa.LargeListArray.from_arrays(at, hashes.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), terms], ["id", "terms"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"id {kind}, terms array<long>").select("id", F.explode("terms").alias("term")).distinct()


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with any term: ``id``, its length ``n`` in terms, and the ``terms`` of the sorted
    ``vocabulary`` that it holds (by position) with their ``counts``."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start, end in slices(part.column(1), SPAN_BYTES):
                piece = part.slice(start, end - start)
                hashes, at, _ = hash_words(*utf8(piece.column(1)), GAPS)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[place] == hashes
                row = np.repeat(np.arange(len(piece)), np.diff(at))[hit]
                keys, counts = np.unique(row * len(vocabulary) + place[hit], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(piece) + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(np.diff(at).astype(np.int64)),
                     pa.ListArray.from_arrays(ends, (keys % len(vocabulary)).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, counts.astype(np.int64))], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(batches, "id long, n long, terms array<int>, counts array<long>").where("n > 0")


def _best(counted: DataFrame, plan: SharedSums, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """``query, doc_id, score``: of each task's documents the best ``k`` of each query."""
    width = max(1, CELLS // max(plan.nodes, len(plan.rest), len(plan.starts)))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
        bar = np.ones(len(plan.starts) - 1, dtype=np.int64)
        for whole in parts:
            for start in range(0, len(whole), width):
                part = whole.slice(start, width)
                n = part.column(1).to_numpy()
                terms, counts = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
                m = 50 + 50 * n * documents // length
                sums = np.zeros((plan.nodes, len(part)), dtype=np.int64)
                sums[terms, row] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m[row]))
                found = combine(plan, sums)
                query, at = np.nonzero(found >= bar[:, None])
                queries, scores = np.concatenate([queries, query]), np.concatenate([scores, found[query, at]])
                ids = np.concatenate([ids, part.column(0).to_numpy()[at]])
                order = np.lexsort((ids, -scores, queries))
                firsts = np.searchsorted(queries[order], np.arange(len(bar)))
                place = np.arange(len(order)) - firsts[queries[order]]
                bar[queries[order][place == k - 1]] = scores[order][place == k - 1]
                queries, ids, scores = (x[order][place < k] for x in (queries, ids, scores))
        yield pa.RecordBatch.from_arrays([pa.array(queries), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return counted.where("id is not null and size(terms) > 0").mapInArrow(batches, "query long, doc_id long, score long")


#: The same ranking as DuckDB SQL over the tables ``documents`` and ``benchmark``.
RANK_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
total AS (SELECT count(*)::BIGINT AS documents, sum(n)::BIGINT AS length FROM sizes),
held AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM held, total GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * documents) // length))))::BIGINT AS score
    FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), total GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, query_col: str = "item_id",
                   query_text: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best.

    Returns the query's id, ``rank`` from 1, ``doc_id`` and ``score``, for scores above 0; equal scores
    rank by ascending id. Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    in lower case. A term adds more the rarer it is and the more often the document holds it, less so in long documents
    (see ``_best``, in whole numbers, so that results don't depend on the order of sums).
    Queries that share an id count as one query with the terms of all; queries without terms have
    no rows. Documents without an id count in the statistics but aren't listed; each row of a
    repeated id is a document of its own.
    """
    spark = docs.sparkSession
    asked = _terms_of(queries.select(F.col(query_col).alias("id"), F.col(query_text).alias("text")))
    asked = asked.groupBy("id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    asked = written(asked, "queries")
    blocks = max(1, math.ceil(asked.count() / BLOCK))
    numbered = written(
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .withColumn("query", (F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1).cast("long")), "query-blocks")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind, folder = asked.schema["id"].dataType.simpleString(), new_folder(spark, "ranked")
    columns = f"{query_col} {kind}, rank int, doc_id long, score long"
    spark.createDataFrame([], columns).write.parquet(folder)
    for block in range(blocks):
        mine = numbered.where(F.col("block") == block)
        terms = [r.terms for r in mine.orderBy("query").select("terms").collect()]  # about BLOCK queries
        if not terms:
            continue
        vocabulary = np.unique(np.concatenate([np.array(t, dtype=np.int64) for t in terms]).view(np.uint64))
        plan = share_sums([np.searchsorted(vocabulary, np.array(t, dtype=np.int64).view(np.uint64)).tolist() for t in terms],
                          len(vocabulary))
        counted = written(_count_terms(texts, vocabulary), "term-counts")
        total = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("length")).first()
        if not total.documents:
            continue
        held = np.zeros(len(vocabulary))
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in held], dtype=np.int64)
        best = _best(counted, plan, weights, total.documents, total.length, k)
        order = (F.desc("score"), "doc_id")
        # Each task sends k documents a query; they are cut to k per share of tasks, then to k.
        best = best.withColumn("share", F.spark_partition_id() % 64)
        for keys in (("query", "share"), ("query",)):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
        (best.join(F.broadcast(mine.select("query", F.col("id").alias(query_col))), "query")
         .select(query_col, "rank", "doc_id", "score").write.mode("append").parquet(folder))
    return spark.read.schema(columns).parquet(folder)
