"""Delete runs of lines that repeat text from earlier documents, by a suffix array.

Lines become numbers and documents become sequences of them. Only stretches of lines that
occur more than once matter, and equal stretches are one from the start, however often
they are copied. Their suffixes are ranked by prefix doubling: the ranks over ``n`` lines,
paired with those ``n`` lines further on, give the ranks over ``2n`` lines in one sort.

Suffixes that agree on their first lines, up to the wanted number of words, are an
interval of the array with that common prefix. All but its earliest member are later
copies. The same for the lines before a given end makes every maximal run whole: each
line of a repeated run lies in a shortest long-enough window that either begins or ends
in it. As every line holds a word, ranks deeper than the wanted words are never needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.mixing import word_count
from marquee.llm.storage import written


def _ranks(pairs: DataFrame) -> DataFrame:
    """Number the different ``(rank, next)`` pairs in their order.

    The numbers grow along the sorted partitions. They have gaps, which ranks may have.
    """
    order = pairs.select("rank", "next").distinct().repartitionByRange("rank", "next")
    return written(order.sortWithinPartitions("rank", "next")
                   .withColumn("deeper", F.monotonically_increasing_id()), "suffix-ranks")


def _double(suffixes: DataFrame, depth: int) -> DataFrame:
    """Ranks over ``2 * depth`` lines from those over ``depth``; shorter suffixes end here."""
    along = Window.partitionBy("stretch").orderBy("at")
    pairs = (suffixes.withColumn("next", F.lead("rank", depth).over(along)).where("next is not null"))
    return written(pairs.join(_ranks(pairs), ["rank", "next"])
                   .select("stretch", "at", F.col("deeper").alias("rank")), "suffixes")


def shortest_windows(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the shortest windows of ``least`` words from each line on and up to each."""
    sums = np.concatenate([[0], np.cumsum(words)])
    starts, ends = np.arange(len(words)), np.searchsorted(sums, sums[:-1] + least)
    found = [np.stack([starts, ends - starts])[:, ends < len(sums)]]
    ends = np.arange(1, len(sums))[sums[1:] >= least]
    starts = np.searchsorted(sums, sums[ends] - least, "right") - 1
    found.append(np.stack([starts, ends - starts]))
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def _windows(least: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[np.zeros(0, np.int64)] for _ in range(7)]
            for stretch, doc, lines in zip(*batch.columns):
                place, at, _, words = (lines.values.field(k).to_numpy().astype(np.int64) for k in range(4))
                starts, sizes = shortest_windows(words, least)
                depth = 1 << np.floor(np.log2(sizes)).astype(np.int64)
                for column, values in zip(out, (np.full(len(starts), stretch.as_py()), np.full(len(starts), doc.as_py()),
                                                starts, sizes, depth, at[starts], at[starts + sizes - 1])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out],
                                             ["stretch", "id", "at", "size", "depth", "first", "last"])
    return windows


def _merged(ranges: DataFrame) -> DataFrame:
    """Join touching and overlapping ranges ``first, last`` of each ``id`` into ``runs``."""
    before = Window.partitionBy("id").orderBy("first", "last")
    apart = F.col("first") > F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1)) + 1
    return (ranges.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs")))


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Line ranges that repeat ``min_words`` words or more from earlier text.

    Returns ``id_col, runs``: disjoint ranges ``first, last`` of line numbers (from 0, blank
    lines counted), for documents that have any. Earlier means in a document with a smaller
    id, or further up in the same one without overlap. Lines are equal if they differ only in
    the white space around them, and blank lines don't part a run. NULL texts have no lines
    and rows without an id are passed over. Equal rows count once.
    """
    split = F.transform(F.split(F.col(text_col), "\n"), lambda x, i: F.struct(
        i.alias("at"), F.trim(F.regexp_replace(x, r"[\x09-\x0D]", " ")).alias("text")))
    lines = written(
        docs.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"),
            F.posexplode(F.filter(split, lambda x: x["text"] != "")).alias("place", "line"))
        .select("id", "place", "line.at", F.xxhash64("line.text").alias("rank"),
                word_count(F.col("line.text")).cast("int").alias("words")), "lines")
    repeated = lines.groupBy("rank").count().where("count > 1").select("rank")
    in_doc = Window.partitionBy("id").orderBy("place")
    total = F.aggregate("lines", F.lit(0), lambda s, x: s + x["words"])
    copies = written(
        lines.join(repeated, "rank", "left_semi")
        .withColumn("island", F.col("place") - F.dense_rank().over(in_doc))
        .groupBy("id", "island")
        .agg(F.array_sort(F.collect_set(F.struct("place", "at", "rank", "words"))).alias("lines"))
        .where(total >= min_words).withColumn("stretch", F.xxhash64("lines.rank")), "stretches")

    # Equal stretches count once, as the earliest of them; all others are later copies.
    first = written(copies.groupBy("stretch").agg(F.min(F.struct("id", "island", "lines")).alias("first"))
                    .select("stretch", "first.*"), "first-stretches")
    later = (copies.join(first.select("stretch", F.col("id").alias("of"), F.col("island").alias("there")), "stretch")
             .where("id <> of or island <> there")
             .select("id", F.element_at("lines", 1)["at"].cast("long").alias("first"),
                     F.element_at("lines", -1)["at"].cast("long").alias("last")))

    windows = written(first.select("stretch", "id", "lines").mapInArrow(
        _windows(min_words), "stretch long, id long, at long, size long, depth long, first long, last long"),
        "line-windows")
    deepest = windows.agg(F.max("depth")).first()[0] or 0
    suffixes = first.select("stretch", F.posexplode("lines.rank").alias("at", "rank"))
    levels, depth = suffixes.withColumn("depth", F.lit(1)), 1
    while depth < deepest:
        suffixes, depth = _double(suffixes, depth), 2 * depth
        levels = levels.unionByName(suffixes.withColumn("depth", F.lit(depth)))

    # Windows of one size are equal if their first and their last ``depth`` lines are.
    head = levels.select("stretch", "depth", "at", F.col("rank").alias("head"))
    tail = levels.select("stretch", "depth", F.col("at").alias("end"), F.col("rank").alias("tail"))
    named = written(windows.withColumn("end", F.col("at") + F.col("size") - F.col("depth"))
                    .join(head, ["stretch", "depth", "at"]).join(tail, ["stretch", "depth", "end"])
                    .select("size", "head", "tail", "id", "first", "last"), "named-windows")
    intervals = (named.groupBy("size", "head", "tail")
                 .agg(F.min(F.struct("id", "first", "last")).alias("earliest"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    repeats = (named.join(intervals, ["size", "head", "tail"])
               .where("id > earliest.id or first > earliest.last").select("id", "first", "last"))
    return _merged(later.unionByName(repeats)).withColumnRenamed("id", id_col)


def without_repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                          text_col: str = "text", runs_col: str = "removed_runs") -> DataFrame:
    """Delete later copies of repeated line runs from the texts.

    Keeps all rows and columns of ``docs`` and adds ``runs_col`` (line ranges, NULL if
    none), in place of any such column; a text of which nothing is left is empty.
    """
    runs = repeated_runs(docs, min_words, id_col, text_col).select(
        F.col(id_col).alias("_of"), F.col("runs").alias("_runs"))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda x, i: ~F.exists(
        "_runs", lambda run: i.between(run["first"], run["last"])))
    return (docs.join(runs, F.col(id_col) == F.col("_of"), "left").drop("_of")
            .withColumn(text_col, F.when(F.col("_runs").isNull(), F.col(text_col))
                        .otherwise(F.array_join(kept, "\n"))).drop(runs_col).withColumnRenamed("_runs", runs_col))
