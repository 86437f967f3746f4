"""Writers of the people jobs: Parquet tables, report tables, partitioned copies, text.

Every writer replaces its target in full (mode ``overwrite``), so reruns are
idempotent. Row counts are taken with an ``Observation`` attached as the last step
before the write: the rows are counted in the same pass that writes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on rows per output file, so a dominant partition value is split into
# several files instead of one huge one.
MAX_RECORDS_PER_FILE = 5_000_000


def write_parquet_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                          dynamic: bool = False) -> int:
    """Replace ``path`` with ``df`` as Parquet and return the number of rows written.

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def write_parquet_observed(df: DataFrame, path: str, metrics: dict[str, Column],
                           partition_by: tuple[str, ...] = ()) -> dict[str, int]:
    """Replace ``path`` with ``df`` and return aggregate ``metrics`` taken in the same pass."""
    obs = Observation(f"metrics_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, *[agg.alias(name) for name, agg in metrics.items()])
    writer = observed.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return {k: int(v) for k, v in obs.get.items()}


def write_partitioned_copy(df: DataFrame, path: str, column: str,
                           extra_keys: tuple[str, ...] = (), files: int | None = None,
                           dynamic: bool = False) -> int:
    """Write one folder per value of ``column`` (under ``extra_keys`` folders).

    By default rows are rebalanced on the partition keys: adaptive execution then
    splits a value holding most rows into several tasks and files, and packs small
    values together, instead of round-robin spreading every value over every task.
    ``files`` asks for a fixed number of write tasks instead. The whole copy is
    replaced, so values absent from ``df`` disappear; with ``dynamic`` only the folders of ``df`` are.
    """
    keys = (*extra_keys, column)
    if files is None:
        spread = df.hint("rebalance", *keys)
    else:
        spread = df.repartition(files)
    return write_parquet_counted(spread, path, partition_by=keys, dynamic=dynamic)


def read_partition(spark: SparkSession, path: str, schema: T.StructType, column: str,
                   value) -> DataFrame:
    """Read the rows of one partition value back, scanning only that folder.

    The schema is given explicitly so the partition column keeps its declared type
    (a department named ``007`` stays the string ``007``) and so an empty copy can be
    read at all.
    """
    return spark.read.schema(schema).parquet(path).where(F.col(column) == F.lit(value))


def write_text_lines(lines: DataFrame, path: str, order: tuple[str, ...] = ("line_no",),
                     partition_by: tuple[str, ...] = (), dynamic: bool = False) -> None:
    """Write ordered text lines as UTF-8, one file per report.

    A single report goes to one task so its file is in line order; with
    ``partition_by`` each run's lines go to their own folder, sorted within it, and with
    ``dynamic`` only the folders of the runs in ``lines`` are replaced.
    """
    staged = lines.repartition(*partition_by) if partition_by else lines.repartition(1)
    writer = (staged.sortWithinPartitions(*partition_by, *order).select(*partition_by, "line").write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
    (writer.partitionBy(*partition_by) if partition_by else writer).text(path)


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files inside a written text folder."""
    return (spark.read.text(path).select(F.input_file_name().alias("file")).distinct())


def write_concurrently(writes: dict[str, Callable[[], int]], max_parallel: int = 4
                       ) -> dict[str, int]:
    """Run independent writes as concurrent Spark jobs; returns each write's result.

    Each callable performs one write action. Submitting them from several threads lets
    the scheduler fill idle executor slots with the next job's tasks instead of waiting
    for a small job's last task.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
        return {name: f.result() for name, f in futures.items()}
