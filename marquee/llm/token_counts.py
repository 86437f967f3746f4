"""Token counts of texts under a tokenizer file, computed in Arrow batches.

Only lengths leave the Python workers. Texts go to the tokenizer in batches of about a
megabyte. Long ones are cut first, at single spaces between two word characters, where a
byte-level tokenizer always starts a new token, so the parts' counts add up to the whole's.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 16
_SAFE_CUT = re.compile(r"(?<=\w) (?=\w)")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=4)
def load_counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function that counts the tokens of each text, and whether texts may be cut.

    ``.json`` files are read by tokenizers and ``.model`` files by sentencepiece. Begin, end
    and other added tokens are left out.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)], False
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    import json

    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as file:
        plan = json.load(file)
    first = plan.get("pre_tokenizer") or {}
    cuttable = (plan.get("normalizer") is None and first.get("type") == "ByteLevel"
                and first.get("use_regex", True) and not first.get("add_prefix_space", True)
                and not any(re.search(r"\s", t["content"]) or t.get("lstrip") or t.get("rstrip")
                            or t.get("single_word") for t in plan.get("added_tokens", ())))
    return lambda texts: [len(x.ids) for x in
                          tokenizer.encode_batch_fast(texts, add_special_tokens=False)], cuttable


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, cuttable = load_counter(os.path.expandvars(path))
        for batch in batches:
            totals = np.zeros(batch.num_rows, dtype=np.int64)
            rows, texts, waiting = [], [], 0

            def settle():
                np.add.at(totals, rows, counter(texts))
                rows.clear(), texts.clear()

            for row, text in enumerate(batch.column(2)):
                text = text.as_py() or ""
                for part in parts(text) if cuttable else (text,):
                    rows.append(row)
                    texts.append(part)
                    waiting += len(part)
                    if waiting >= BATCH_BYTES:
                        settle()
                        waiting = 0
            if texts:
                settle()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(totals)],
                                             ["id", "n_bytes", "n_tokens"])
    return count


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer`` is the file's path on the executors; environment variables in it are
    resolved there. Returns a row per row of ``docs``: the id, ``n_bytes`` (of the UTF-8
    text), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). NULL counts as empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count(tokenizer), "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
