"""Find exact copies of texts, white space aside, hashing only texts that may have one.

Three passes refine the groups. The first counts texts by length, the second counts those
of a shared length by the hash of their opening. Only texts that still share both are hashed
in full, and equal full hashes make a group. Texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import written

#: Characters of a text's opening that the second pass hashes.
OPENING = 64
#: The first two passes count keys in this many slots, which bounds what is broadcast. Keys that
#: fall into one slot by chance only let more texts through to the full hash.
SLOTS = 1 << 20


#: The groups as DuckDB SQL over the table ``documents``.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER same AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256 ORDER BY points DESC, doc_id)
"""


def bare_text(text: Column) -> Column:
    """A text without white space (space and U+0009 to U+000D); NULL reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _slot(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def _crowded(rows: DataFrame, *keys: str) -> DataFrame:
    """Slots that more than one row falls into; ``SLOTS`` rows at most."""
    counts = rows.groupBy(_slot(*keys).alias("slot")).agg(F.count("*").alias("rows"))
    return F.broadcast(counts.where("rows > 1").select("slot"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: Sequence[str] = ()) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns one row per row of ``docs``: the id, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept``, and the columns named in ``carry``. Of equal texts the one with most
    characters stays, white space included, then the one with the smallest id. NULL and
    empty texts are equal. Ids may repeat or be NULL: of rows that tie in everything one
    stays, and a row without an id stays only where no row with one is as long.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
                       F.length(F.coalesce(text_col, F.lit(""))).alias("points"), bare_text(F.col(text_col)).alias("bare"))
    rows = rows.withColumns({"length": F.length("bare"), "opening": F.xxhash64(F.substring("bare", 1, OPENING))})
    outline = written(rows.select("length", "opening"), "text-outlines")
    same_length = outline.join(_crowded(outline, "length"), _slot("length") == F.col("slot"), "left_semi")
    same_opening = _crowded(same_length, "length", "opening")
    hashed = written(
        rows.join(same_opening, _slot("length", "opening") == F.col("slot"), "left")
        .select("id", "carried", "points", F.when(F.col("slot").isNotNull(), F.unhex(F.sha2("bare", 256))).alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    groups = written(
        hashed.where("digest is not null").groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("points"), F.isnull("id"), "id", "row")).alias("best"))
        .where("group_size > 1"), "text-groups")
    own = {"keep_id": F.col("id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    alone = hashed.where("digest is null").withColumns(own)
    shared = hashed.where("digest is not null").join(groups, "digest", "left").withColumns({
        "keep_id": F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")),
        "kept": F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)),
        "group_size": F.coalesce("group_size", F.lit(1).cast("long"))})
    columns = [F.col("id").alias(id_col), "keep_id", "group_size", "kept", *(F.col("carried")[name].alias(name) for name in carry)]
    return alone.select(columns).unionByName(shared.select(columns))
