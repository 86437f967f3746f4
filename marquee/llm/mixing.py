"""Mix sources to target weights by pivotal rounding of fractional copy numbers.

A source's target is met by giving each of its documents the same expected number of
copies. The whole part is certain. The fractions are rounded by pivotal duels: of two
documents, one takes as much of the other's fraction as makes one of them a whole copy
or none. Every document keeps its expectation, and the number of copies keeps its sum.

Duels run in a reduction tree. Its leaves are small blocks of documents of about equal
size from one source, cut by a hash of the id. The one fraction that a block leaves meets
those of the neighbouring blocks, then those of the other size classes. No task ever
holds more than some dozens of documents of a source, however large that source is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import written

#: Bits of the id's hash that one level of the tree joins, and documents a leaf should hold.
LEVEL_BITS, LEAF = 4, 16
#: Size classes for each doubling of a document's size.
CLASSES = 16
_WORDS = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def word_count(text: Column) -> Column:
    """Words parted by white space; NULL has none."""
    marks = F.length(F.regexp_replace(text, _WORDS, "x"))
    return F.when(F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), marks).otherwise(0).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size``.

    Sources in code-point order, NULL last, take ``weights`` in turn and divide ``share``
    times the total size by them. No target exceeds ``most`` times its source's size; what
    is over goes to the others by weight. All targets are then ``least(limit, level *
    weight)`` for one level, found by filling sources in the order in which they reach
    their limit. The windows here hold one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (turn % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything) * min(share, most)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
            .withColumn("level", level).withColumn("place", F.row_number().over(by_limit))
            .withColumn("level", F.min_by("level", F.when(
                F.col("limit") >= F.col("level") * F.col("weight") * (1 - 1e-12), F.col("place")))
                .over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .select("source", "source_size", "target"))


def _duels(units: Column, seed: int) -> Column:
    """Play a sorted array of units against each other; ``left`` holds the last fraction."""

    def duel(state: Column, unit: Column) -> Column:
        one, two = state["left"], unit
        total = one["part"] + two["part"]
        draw = (F.pmod(F.xxhash64(F.lit(seed), one["key"], two["key"], one["id"], two["id"]), F.lit(1 << 53))
                / float(1 << 53))
        # Below one copy, one of the two gets none; otherwise, one gets a whole copy.
        first_stays = F.when(total < 1, draw * total < one["part"]).otherwise(
            draw * (2 - total) >= 1 - two["part"])
        stays = F.when(first_stays, one).otherwise(two)
        done = F.when(first_stays, two).otherwise(one)
        whole = F.when(total < 1, 0.0).otherwise(1.0)
        return F.struct(stays.withField("part", total - whole).alias("left"),
                        F.concat(state["done"], F.array(done.withField("part", whole))).alias("done"))

    start = F.struct(units[0].alias("left"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, duel)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Choose how many copies of each document a mix takes.

    Returns a row per row of ``docs``: the id, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (the words that its source should give), ``copies`` and
    ``taken`` (``copies * size``). ``copies`` never exceeds ``most`` rounded up. The result
    depends on ids, sizes and ``seed`` only, not on the order or partitions of the rows.
    Rows equal in id, source and size are drawn one by one, as interchangeable ones. NULL
    texts have size 0, and a NULL source is a source.
    """
    rows = written(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "document-sizes")
    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    documents = by_source.agg(F.sum("n")).first()[0] or 1
    targets = written(source_targets(by_source.drop("n"), weights, share, most), "source-targets")

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("copies", copies).withColumn("whole", F.floor("copies"))
             .select("source", "source_size", "target", F.floor(F.log2(F.col("size") + 1) * CLASSES).alias("class"),
                     F.struct(F.xxhash64("id", "size", F.lit(seed)).alias("key"), "id", "size",
                              (F.col("copies") - F.col("whole")).alias("part"), "whole").alias("unit")))
    bits = max(0, math.ceil(math.log2(documents / LEAF)))
    levels = [*range(bits, 0, -LEVEL_BITS), 0, None]
    open_units, settled = units.where("unit.part > 0"), [units.where("unit.part = 0")]
    for level in levels:
        # The leading bits of the hash name the block; the last level joins the size classes.
        block = [] if level is None else [F.col("class"), F.shiftrightunsigned("unit.key", 64 - level).alias("block")
                                          if level else F.lit(0).alias("block")]
        of_block = (open_units.groupBy("source", "source_size", "target", *block)
                    .agg(F.array_sort(F.collect_list(F.struct(F.col("class").alias("order"), "unit")))
                         .alias("units"), F.min("class").alias("least")))
        played = written(of_block.select("source", "source_size", "target", F.col("least").alias("class"),
                                         _duels(F.transform("units", lambda x: x["unit"]), seed).alias("end")),
                         "mixing-level")
        keep = ["source", "source_size", "target", "class"]
        settled.append(played.select(*keep, F.explode("end.done").alias("unit")))
        open_units = played.select(*keep, F.col("end.left").alias("unit"))
    # One fraction is left of each source: a whole copy or none, by chance.
    last = F.when(F.pmod(F.col("unit.key"), F.lit(1 << 53)) / float(1 << 53) < F.col("unit.part"), 1.0).otherwise(0.0)
    settled.append(open_units.withColumn("unit", F.col("unit").withField("part", last)))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    number = (F.col("unit.whole") + F.col("unit.part")).cast("int")
    return out.select(F.col("unit.id").alias(id_col), F.col("source").alias(source_col), F.col("unit.size").alias("size"),
                      "source_size", "target", number.alias("copies"), (number * F.col("unit.size")).alias("taken"))
