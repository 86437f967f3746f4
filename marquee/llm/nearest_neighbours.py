"""Exact nearest neighbours by inner product, screened with 8-bit products.

Vectors are dealt into blocks, and every block of queries meets every block of candidates
once. Within such a tile, vectors rounded to 8-bit integers give all products cheaply,
and the rounding errors bound how far each is off. Pairs that cannot be among the best k
go; the others are computed anew in double precision. Heaps merge the tiles' lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATES, QUERIES = 4096, 1024
_FOUND = "query_id long, found array<struct<score: double, vec_id: long>>"
_LIST = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (held as float32, whose products and sums of them are exact), each row's
    scale, the length of the rounded vector and the length of what rounding took away."""
    scale = np.abs(vectors).max(axis=1) / 127
    scale[scale == 0] = 1
    small = np.rint(vectors / scale[:, None])
    rounded = small * scale[:, None]
    return (small.astype(np.float32), scale, np.linalg.norm(rounded, axis=1),
            np.linalg.norm(vectors - rounded, axis=1))


def tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         k: int) -> Iterator[list[tuple[float, int]]]:
    """For each query, its best ``k`` of the tile's candidates, best first."""
    a, scale_a, length_a, lost_a = quantise(queries)
    b, scale_b, length_b, lost_b = quantise(vectors)
    products = np.zeros((len(queries), len(vectors)))
    for start in range(0, a.shape[1], 1024):  # sums of 1024 products stay exact in float32
        products += a[:, start:start + 1024] @ b[:, start:start + 1024].T
    products *= scale_a[:, None] * scale_b
    error = np.outer(lost_a, length_b + lost_b) + np.outer(length_a, lost_b)
    error += 1e-9 * np.outer(length_a + lost_a, length_b + lost_b)
    products[query_ids[:, None] == ids] = -np.inf
    low = products - error
    bar = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    possible = (products + error >= bar[:, None]) & (products > -np.inf)
    for row, query in zip(possible, queries):
        at = np.flatnonzero(row)
        scores = (vectors[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -scores))[:k]
        yield list(zip(scores[best].tolist(), ids[at][best].tolist()))


def _block(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, sorted by id, one row an id."""
    ids = rows.values.field(0).to_numpy()
    vectors = rows.values.field(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ids, first = np.unique(ids, return_index=True)
    return ids, vectors.reshape(len(rows.values), -1)[first]


def _tiles(k: int):
    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                query_ids, queries = _block(left)
                found = [[{"score": s, "vec_id": i} for s, i in best]
                         for best in tile(query_ids, queries, *_block(right), k)]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(found, _LIST)],
                                                 ["query_id", "found"])
    return tiles


def _merge(k: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [[{"score": -s, "vec_id": i} for s, i in islice(heapq.merge(
                *([(-x["score"], x["vec_id"]) for x in part] for part in lists)), k)]
                for lists in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, _LIST)], ["query_id", "found"])
    return merge


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, its own id left out.

    ``is_query`` selects the queries among the rows of ``vectors``; every row is a candidate.
    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the smaller id; all
    candidates, if there are fewer than ``k``. Rows whose id or vector is NULL, empty, all
    zeros, or holds a NULL, NaN or infinite component take no part. Vectors meet only those
    of their own length. Of rows that share an id, the one with the least vector counts.
    """
    v = F.col("vector")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(F.col("id").isNotNull() & F.coalesce(
                F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                & F.exists(v, lambda x: x != 0), F.lit(False)))
            .withColumn("length", F.size(v)))
    n, q = rows.agg(F.count("*"), F.count_if("is_query")).first()
    candidate_blocks, query_blocks = -(-n // CANDIDATES) or 1, -(-q // QUERIES) or 1

    def blocks(part: DataFrame, count: int, name: str) -> DataFrame:
        return (part.groupBy("length", F.pmod(F.xxhash64("id"), F.lit(count)).alias(f"{name}_block"))
                .agg(F.array_sort(F.collect_list(F.struct("id", "vector"))).alias(name)))

    queries = (blocks(rows.where("is_query"), query_blocks, "queries")
               .withColumn("candidates_block", F.explode(
                   F.sequence(F.lit(0).cast("long"), F.lit(candidate_blocks - 1).cast("long")))))
    pairs = queries.join(blocks(rows, candidate_blocks, "candidates"), ["length", "candidates_block"])
    lists = (pairs.repartition(candidate_blocks * query_blocks, "candidates_block", "queries_block")
             .select("queries", "candidates").mapInArrow(_tiles(k), _FOUND))
    merged = (lists.groupBy("query_id").agg(F.collect_list("found").alias("lists"))
              .mapInArrow(_merge(k), _FOUND))
    return (merged.select("query_id", F.posexplode("found").alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", "near.score"))
