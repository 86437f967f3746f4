"""Join helpers: broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.workspace import ensure_checkpoint_dir

# Largest size a side may have to be shipped whole to every task.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast join for ``df`` only after measuring it under ``max_bytes``.

    A row counts with the bytes of its texts and 16 for each column. A larger side is
    returned unchanged, so the planner falls back to a shuffled sort-merge or hash join.
    """
    row = F.lit(16 * len(df.columns)).cast("bigint")
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            row = row + F.coalesce(F.octet_length(f"`{field.name}`"), F.lit(0))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for small derived tables that are both size-checked and joined, so the work
    behind them runs once; the reliable checkpoint survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
