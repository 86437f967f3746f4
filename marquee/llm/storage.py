"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

import pyarrow.fs
from pyspark.sql import DataFrame

from marquee.workspace import new_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: later steps, and tasks that run again after an executor is lost,
    read the files instead of computing the rows anew.
    """
    spark = df.sparkSession
    folder = new_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def store_of(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The store that a path of Spark's lies in, and the path there, for tasks that handle files themselves."""
    return pyarrow.fs.FileSystem.from_uri(arrow_uri(uri))


def arrow_uri(uri: str) -> str:
    """Spark's name for a path as Arrow's file systems know it."""
    scheme, _, rest = uri.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"/dbfs/{rest.lstrip('/')}" if scheme == "dbfs" else uri
