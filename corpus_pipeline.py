"""Prepare a corpus for training: five stages from raw documents to a weighted mix.

Each stage is a function of ``(spark, docs, sf_dir)``. It gets all documents that the one
before kept and returns the same columns; the last adds how often the mix takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.decontamination import benchmark_matches
from marquee.llm.line_runs import without_repeated_runs
from marquee.llm.mixing import mix_sources, word_count
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.quality_rules import quality_scores
from marquee.llm.storage import written


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not in ``rejected``; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learnt from all labels, finds more likely bad."""
    scores = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return _without(docs, scores.where("score < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs that an earlier document holds, and documents of which nothing is left."""
    cut = F.col("_cut").isNotNull()
    kept = without_repeated_runs(docs, runs_col="_cut").where(~cut | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return _without(docs, benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``copies`` and the words ``taken``.

    Rows that share an id (or have none), source and size get one draw each.
    """
    size = word_count(F.col("text"))
    draws = (mix_sources(docs).groupBy(F.xxhash64("doc_id", "source", "size").alias("_key"))
             .agg(F.sort_array(F.collect_list("copies")).alias("_draws")))
    same = Window.partitionBy("_key").orderBy(F.xxhash64("text"))
    drawn = (docs.drop("copies", "taken").withColumn("_size", size)
             .withColumn("_key", F.xxhash64(F.col("doc_id").cast("long"), "source", "_size"))
             .withColumn("_nth", F.row_number().over(same) - 1).join(draws, "_key")
             .withColumn("copies", F.get("_draws", F.col("_nth"))).where("copies > 0"))
    return drawn.withColumn("taken", F.col("copies") * F.col("_size")).drop("_key", "_nth", "_draws", "_size")


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
