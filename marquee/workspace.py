"""Shared working folders for intermediate tables, checkpoints and job outputs.

On a cluster every executor must see these folders, so they live under the folder the
session names in ``spark.checkpoint.dir``. Nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder of ``spark.checkpoint.dir`` (conf or SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root (not created until written)."""
    return f"{shared_root(spark)}/marquee/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared root when only the conf names it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/marquee/rdd-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the data files a Spark write left in ``folder`` (no Spark job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().toString() for status in fs.listStatus(hpath)]
    return sorted(n for n in names if n.rsplit("/", 1)[-1].startswith("part-"))
