"""The corpus operators applied to whole tables, as jobs of ``(spark, sf_dir)``.

``sf_dir`` is the folder that holds the tables ``documents``, ``embeddings``, ``pages``,
``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import benchmark_matches
from marquee.llm.exact_copies import bare_text, exact_copies
from marquee.llm.language_model import log_probabilities
from marquee.llm.licenses import licenses
from marquee.llm.lexical_search import rank_documents
from marquee.llm.line_runs import without_repeated_runs
from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.nearest_neighbours import nearest_neighbours
from marquee.llm.quality_rules import quality_scores
from marquee.llm.storage import written
from marquee.llm.token_counts import token_counts
from marquee.llm.warc import archive_round_trip
from marquee.llm.whitening import complete_vectors, fit, identity_error, whiten

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(_table(spark, sf_dir, "documents"), words=3, percent=85)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1,024."""
    return token_counts(_table(spark, sf_dir, "documents"), TOKENIZER)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written to WARC archives and listed from them."""
    return archive_round_trip(spark, _table(spark, sf_dir, "pages"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of each document in a mix of all sources by weight."""
    return mix_sources(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark questions that documents hold, also with other values filled in."""
    return benchmark_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return log_probabilities(_table(spark, sf_dir, "documents"), is_training)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without line runs of 50 words or more that an earlier one holds."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return without_repeated_runs(docs).select("doc_id", "removed_runs", "text")


def page_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence of every page, stated or inherited from a directory."""
    return licenses(_table(spark, sf_dir, "pages"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark question best by words."""
    return rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), k=50)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 32 directions of largest variance, each scaled to unit variance.

    Entries are taken as whole numbers of 1/64 above a fixed offset, so that sums over the table are exact.
    ``deviation`` is NULL if it exceeds a long, ``whitened`` if the vectors don't differ along the component.
    """
    rows = complete_vectors(_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    steps = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("steps"))
    by = fit(steps, "steps", components=32)
    out = written(whiten(steps, "steps", by), "whitened")
    off = F.zip_with("steps", F.array(*(F.lit(s).cast("long") for s in by.sums)).cast("array<long>"),
                     lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(by.n).cast("long")), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*(F.lit(float(v / by.total_variance)) if by.total_variance else F.lit(0.0) for v in by.variances))
    return (out.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(by.n).cast("long").alias("n"), "deviation",
                    F.when(~F.isnan("value"), F.col("value")).alias("whitened"),
                    F.get(explained.cast("array<double>"), F.col("at")).alias("explained"),
                    F.lit(identity_error(out)).alias("identity_error")))


def copied_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, with the hash of every text."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", F.sha2(bare_text(F.col("text")), 256).alias("text_sha256"))
    return exact_copies(docs, carry=["text_sha256"])
