"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

Two fixed permutations make all coordinates of a signature: the first scatters the
shingles over a ring of 2^32 places, the second is applied after turning the ring a
step further for each coordinate, and the smallest value counts. Documents that agree on
a band of coordinates meet in a bucket; pairs from buckets are confirmed by the exact
Jaccard similarity of their shingle sets.

Copies cost nothing extra: texts with equal sets are one entry from the start. A bucket
first compares its members with its smallest one only. Members that this leaves in
different components are then compared in blocks that give only links which join
components, so a large bucket is neither gathered in one task nor written out as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.storage import written
from marquee.llm.word_hashes import mix, runs, slices, word_hashes

COORDINATES = 125
BLOCK = 128
_TURNS = (np.arange(COORDINATES, dtype=np.uint64) * np.uint64(0x9E3779B1)).astype(np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of one set of 64-bit shingle numbers."""
    ring = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.full(COORDINATES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(ring), 512):
        x = ring[None, start:start + 512] + _TURNS
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(out, x.min(axis=1), out=out)
    return out


def band_rows(similarity: float) -> int:
    """Most coordinates a band may have while a pair at ``similarity`` shares no band with
    a probability under one in a million."""
    fits = [r for r in range(1, 9) if (1 - similarity ** r) ** (COORDINATES // r) < 1e-6]
    return max(fits, default=1)


def _shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for start, end in slices(column, 1 << 22):
        hashes, rows = word_hashes(column.slice(start, end - start))
        for k in range(end - start):
            yield np.unique(runs(hashes[rows[k]:rows[k + 1]], words))


def _sketch(words: int, rows: int):
    bands = COORDINATES // rows
    salts = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures, buckets = [], [], [], []
            for shingles in _shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                if len(shingles) == 0:
                    keys.append(None), signatures.append(None), buckets.append(None)
                    continue
                both = np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)])
                keys.append(both.tobytes())
                coordinates = signature(shingles)
                signatures.append(coordinates.astype(np.uint16).tobytes())
                folded = salts.copy()
                for part in coordinates[:bands * rows].reshape(bands, rows).T:
                    folded = mix(folded + part)
                buckets.append(folded.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "signature", "buckets"])
    return sketch


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in _shingle_sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "shingles"])
    return sets


def overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share ``percent`` or more of all their shingles."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [overlap(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair), percent)
                    for pair in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _links_between(percent: int):
    """Links that join different components within one cell of a bucket.

    Pairs are compared in full if their signatures allow the wanted similarity, with the
    bound five standard deviations below it. Once a link joins two components, further
    pairs between them say nothing new, so a cell gives fewer links than it has members. A
    pair is compared for the first band that it shares and not again for the others.
    """
    s = percent / 100
    least = COORDINATES * (s - 5 * math.sqrt(s * (1 - s) / COORDINATES))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for band, low, high, members in zip(*(batch.column(k) for k in range(4))):
                band, members = band.as_py(), members.values
                ids, labels, block = (members.field(k).to_numpy().copy() for k in range(3))
                prints = np.stack([np.frombuffer(x.as_buffer(), np.uint16) for x in members.field(3)])
                buckets = members.field(5).flatten().to_numpy().reshape(len(ids), -1)
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members.field(4)]
                right = np.flatnonzero(block == high.as_py())
                for k in np.flatnonzero(block == low.as_py()):
                    others = right[(labels[right] != labels[k]) & ((low != high) | (ids[right] > ids[k]))]
                    others = others[(prints[others] == prints[k]).sum(axis=1) >= least]
                    shared = buckets[others] == buckets[k]
                    for other in others[shared.argmax(axis=1) == band] if len(others) else ():
                        if labels[other] != labels[k] and overlap(sets[k], sets[other], percent):
                            found.append((ids[k], ids[other]))
                            labels[labels == labels[other]] = labels[k]
            pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Returns a row per row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept``
    (whether that is its own id, so one document of each group is kept). Words are parted
    by white space and A-Z count as a-z. A text of fewer words is one shingle. A NULL or
    blank text has none and is linked with nothing. Repeated rows give repeated results;
    a row without an id has no component and is kept.
    """
    rows = band_rows(percent / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(texts.mapInArrow(
        _sketch(words, rows),
        "id long, n_shingles long, set_key binary, signature binary, buckets array<long>"), "sketches")

    # One entry for each different set, named by its smallest document.
    entries = written(
        sketches.where("id is not null and set_key is not null").groupBy("set_key")
        .agg(F.min(F.struct("id", "signature", "buckets")).alias("first"))
        .select("set_key", "first.*"), "entries")
    spread = entries.select("id", F.posexplode("buckets").alias("band", "bucket"))
    shared = (spread.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("hub"))
              .where("size > 1"))
    members = written(spread.join(shared, "bucket"), "bucket-members")

    wanted = members.select("id").distinct()
    candidates = written(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"])
                         .mapInArrow(_sets(words), "id long, shingles binary"), "shingle-sets")

    pairs = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = written(
        pairs.join(candidates.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(candidates.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long"), "links")
    labels = components(links)

    # What the hubs left apart: buckets whose members lie in several components.
    labelled = written(
        members.join(labels.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("label", F.coalesce("component", "id")).drop("component"), "labelled-members")
    apart = (labelled.groupBy("bucket").agg(F.min("label").alias("l"), F.max("label").alias("m"))
             .where("l <> m").select("bucket"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    cells = (labelled.join(apart, "bucket", "left_semi")
             .join(entries.select("id", "signature", "buckets"), "id").join(candidates, "id")
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .groupBy("bucket", "band", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("id", "label", "block", "signature", "shingles", "buckets")).alias("members"))
             .select("band", "low", "high", "members"))
    more = written(cells.mapInArrow(_links_between(percent), "a long, b long"), "more-links")
    groups = components(links.unionByName(more))

    named = (entries.select("set_key", "id")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("set_key", F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True))))
