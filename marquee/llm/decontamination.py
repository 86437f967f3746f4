"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: a number, a unit after a number and a capitalised word that is not
a common one each turn into a placeholder of their type. Windows of words are joined by
hash, as they stand and as templates. Templates count only if their slots are filled
consistently over the whole question: each of its values stands for one value of the document, and
no two for the same. Windows in which half of the words or more are placeholders say little alone:
their templates count only where a document holds every window of the question, and then half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import written
from marquee.llm.word_hashes import SPACES, hash_words, runs, slices, utf8

#: Units that turn into a placeholder when they follow a number.
UNITS = ("mm cm m km in ft yd mi mile miles g kg mg lb lbs oz ton tons l ml s sec min h hr ms second "
         "seconds minute minutes hour hours day days week weeks month months year years meter meters "
         "metre metres gram grams liter liters litre litres dollar dollars cent cents euro euros "
         "percent degree degrees c f k kmh mph").split()
#: Size of the shared filter over benchmark windows; more windows only let more misses through.
FILTER_BITS = 24
#: Items of fewer words say too little to be looked for.
LEAST_WORDS = 4

#: Words that are no names where they are capitalised, as at the start of a sentence.
COMMON_WORDS = """
a about above according across add after again against all almost along already also although always am among an
and another any anyone anything are around as assume at away back be because been before being below beside between
both but by calculate can choose compare complete compute consider consists convert could count decide define
describe determine did discuss divide do does done down draw during each either enough estimate even
eventually every everyone everything explain express factor few finally find first five following for four
from furthermore give given gives half has have having he hence her here hers him his how however i identify if in
initially instead integrate into is it its itself just largest last later least less let list long look many match may
maximize me meanwhile minimize more moreover most much multiply my name near neither never next no nobody none nor
not nothing now of off often on once one only or order other otherwise our out over own per perhaps please prove put
rather read round same second select several shall she should show similarly simplify since six sketch smallest so solve
some someone something sometimes soon state still subtract such suppose take ten than that the their them then there
therefore these they thing third this those though three through throughout thus to today together tomorrow too total
toward true false two under unless until up upon us use using usually verify very was we well were what whatever when
whenever where whereas whether which while who whom whose why will with within without work would write yes yesterday
yet you your""".split()

_GAPS = SPACES.copy()
_GAPS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_DIGITS = np.zeros(256, dtype=bool)
_DIGITS[ord("0"):ord("9") + 1] = True
#: Capital letters of all scripts with code points of up to 16 bits.
_CAPITALS = np.array([chr(c).isupper() for c in range(1 << 16)])
_OPERATORS = np.zeros(256, dtype=np.uint64)
_OPERATORS[[ord(c) for c in "+-*/^=<>%"]] = np.arange(1, 10)


def _known(words: list[str]) -> np.ndarray:
    return np.unique(hash_words(*utf8(pa.array([" ".join(words)])), _GAPS)[0])


_UNIT_WORDS, _COMMON_WORDS = _known(UNITS), _known(COMMON_WORDS)
_NUMBER, _UNIT, _NAME = np.uint64(16), np.uint64(2), np.uint64(3)


def _whole_numbers(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, rows: np.ndarray,
                   begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with the parts of numbers such as 1,250 and 3.5 joined to one word each."""
    after = np.concatenate([data, np.full(4, 0x20, np.uint8)])
    digits = _DIGITS[data[begins]]
    joined = np.zeros(len(words), dtype=bool)
    joined[1:] = digits[1:] & digits[:-1] & ~_GAPS[data[begins[1:] - 2]]
    joined[rows[:-1][rows[:-1] < len(words)]] = False
    ends = np.repeat(offsets[1:], np.diff(rows))
    thousands = (_DIGITS[after[begins + 1]] & _DIGITS[after[begins + 2]] & (begins + 3 <= ends)
                 & (_GAPS[after[begins + 3]] | (begins + 3 == ends)))
    before = data[begins - 1]
    joined &= (before == ord(".")) | ((before == ord(",")) & thousands)
    if not joined.any():
        return words, rows, begins
    first = np.flatnonzero(~joined)
    place = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
    return (np.add.reduceat(words * (2 * place.astype(np.uint64) + np.uint64(1)), first),
            np.searchsorted(first, rows), begins[first])


def _capitals(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Whether the UTF-8 character at each place is a capital letter."""
    one, two, three = (data[np.minimum(begins + k, len(data) - 1)].astype(np.int64) for k in range(3))
    code = np.select([one < 0x80, one < 0xE0, one < 0xF0], [
        one, (one & 0x1F) << 6 | two & 0x3F, (one & 0x0F) << 12 | (two & 0x3F) << 6 | three & 0x3F], 0)
    return _CAPITALS[code]


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the same with placeholders, and where each row's words begin.

    The placeholder of a number that follows another one tells the operator between them.
    """
    data, offsets = utf8(column)
    words, rows, begins = hash_words(data, offsets, _GAPS)
    if not len(words):
        return words, words, rows
    words, rows, begins = _whole_numbers(data, offsets, words, rows, begins)
    number = _DIGITS[data[begins]]
    after_number = np.zeros(len(words), dtype=bool)
    after_number[1:] = number[:-1]
    after_number[rows[:-1][rows[:-1] < len(words)]] = False
    unit = after_number & np.isin(words, _UNIT_WORDS)
    near, far = data[begins - 1], data[begins - 2]
    operator = np.where(after_number, _OPERATORS[np.where(SPACES[near], far, near)], np.uint64(0))
    name = _capitals(data, begins) & ~np.isin(words, _COMMON_WORDS)
    slots = np.select([number, unit, name], [_NUMBER + operator, np.full(len(words), _UNIT), np.full(len(words), _NAME)], words)
    return words, slots, rows


def windows(words: np.ndarray, slots: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``n`` words of one text (all words of a shorter one): a number for its
    words, one for its template, and whether half of its words or more are placeholders."""
    n = min(n, len(words))
    placeholders = np.concatenate([[0], np.cumsum(slots != words)])
    return runs(words, n), runs(slots, n), 2 * (placeholders[n:] - placeholders[:len(words) - n + 1]) >= max(n, 1)


def slot_values(words: np.ndarray, slots: np.ndarray) -> tuple[int, list[int]]:
    """Which slots of a window hold equal values, as a number, and its different values in order."""
    seen: dict[int, int] = {}
    pattern = 0
    for value in words[slots != words].view(np.int64).tolist():
        pattern = (pattern * 31 + seen.setdefault(value, len(seen)) + 1) % (1 << 61)
    return pattern, list(seen)


def _windows_of(n: int, wanted=None):
    """Rows of id, window, slot pattern and values, words in the window, place and whether it counts alone.

    Each window is told by its words (without a pattern) and, if it has placeholders, by its
    template; both have the same place. Without ``wanted``, each text gives all its windows of
    ``n`` words, and a text of placeholders only gives no templates. Else ``wanted`` holds the
    filter that windows must pass and the window lengths to look for.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, sizes = (None, [n]) if wanted is None else wanted.value
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 21):
                words, slots, rows = templates(batch.column(1).slice(start, end - start))
                found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), [], [], np.zeros(0, np.uint64), np.zeros(0, bool))]
                for row in range(end - start):
                    w, s = words[rows[row]:rows[row + 1]], slots[rows[row]:rows[row + 1]]
                    for size in sizes:
                        if len(w) == 0 or (len(w) < size and passes is not None):
                            continue
                        literal, typed, heavy = windows(w, s, size)
                        for keys, is_template in ((literal, False), (typed, True)):
                            use = typed != literal if is_template else np.ones(len(keys), dtype=bool)
                            if passes is not None:
                                use &= passes[keys >> np.uint64(64 - FILTER_BITS)]
                            elif is_template and (s != w).all():
                                continue
                            at = np.flatnonzero(use)
                            if len(at):
                                found.append((np.full(len(at), row), keys[at],
                                              [slot_values(w[p:p + size], s[p:p + size]) if is_template else (0, []) for p in at],
                                              [min(size, len(w))] * len(at), literal[at],
                                              ~heavy[at] if is_template else np.ones(len(at), dtype=bool)))
                at, keys, patterns, lengths, places, alone = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start).take(pa.array(np.concatenate(at))),
                     pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array([x for some in patterns for x, _ in some], pa.int64()),
                     pa.array([x for some in patterns for _, x in some], pa.list_(pa.int64())),
                     pa.array([x for some in lengths for x in some], pa.int32()),
                     pa.array(np.concatenate(places).view(np.int64)), pa.array(np.concatenate(alone))],
                    ["id", "window", "pattern", "values", "size", "place", "alone"])
    return find


def _bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    for batch in batches:
        bits[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bits"])


def _consistent(hits: DataFrame) -> DataFrame:
    """``id, item, place, alone`` of the windows that a document holds with consistent slots.

    A value of an item stands for the document's value that most windows pair it with, and the other way
    round. Where a window is found with other pairs only, the document asks something else, and of the item
    only windows equal word for word count.
    """
    pairs = (hits.select("id", "item", F.explode("slots").alias("slot")).groupBy("id", "item", "slot").agg(F.count("*").alias("n")))
    for side, other in (("asked", "values"), ("values", "asked")):  # an item's own slots, so few rows a group
        rank = Window.partitionBy("id", "item", f"slot.{side}").orderBy(F.desc("n"), f"slot.{other}")
        pairs = pairs.withColumn(f"of_{side}", F.row_number().over(rank))
    meant = pairs.where("of_asked = 1 and of_values = 1").groupBy("id", "item").agg(F.collect_list("slot").alias("meant"))
    fits = F.size(F.array_except("slots", F.coalesce("meant", F.array().cast("array<struct<asked:bigint,values:bigint>>")))) == 0
    places = (hits.join(meant, ["id", "item"], "left").withColumns({"fits": fits, "literal": F.size("slots") == 0})
              .groupBy("id", "item", "place")
              .agg(F.max("fits").alias("fits"), F.max("literal").alias("literal"), F.max(F.col("alone") & F.col("fits")).alias("alone")))
    whole = places.groupBy("id", "item").agg(F.min("fits").alias("whole"))
    return places.join(whole, ["id", "item"]).where("literal or whole").select("id", "item", "place", "alone")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 8, least_share: float = 0.25,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      question_col: str = "text") -> DataFrame:
    """Benchmark items found in each document.

    Returns ``id_col, item_col, matched`` (different windows of the item that the document
    holds; of those that count only with the whole question, half), ``windows`` (those it has)
    and ``share``, for pairs that share ``least_share`` or more. An item of fewer than ``words`` words is one window, and under ``LEAST_WORDS``
    words it never matches. NULL and empty texts match nothing; repeated rows
    count once.
    """
    columns = "id long, window long, pattern long, values array<long>, size int, place long, alone boolean"
    asked = written(
        benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(question_col).alias("text"))
        .mapInArrow(_windows_of(words), columns).where(F.col("size") >= min(words, LEAST_WORDS))
        .withColumnRenamed("id", "item").distinct(), "benchmark-windows")
    # Tasks pass on only windows that this filter of fixed size lets through; the join decides.
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for part in asked.select("window").coalesce(8).mapInArrow(_bitmap, "bits binary").collect():
        bits |= np.frombuffer(part["bits"], np.uint8)
    sizes = sorted(r["size"] for r in asked.select("size").distinct().collect())
    wanted = docs.sparkSession.sparkContext.broadcast((np.unpackbits(bits).astype(bool), sizes))
    seen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _windows_of(words, wanted), columns).select("id", "window", "pattern", "size", "values")
    sizes = asked.groupBy("item").agg(F.countDistinct("place").alias("windows"))
    hits = _consistent(written(
        seen.distinct().join(asked.withColumnRenamed("values", "asked"), ["window", "pattern", "size"])
        .select("id", "item", "place", "alone", F.arrays_zip("asked", "values").alias("slots")), "benchmark-hits"))
    return (hits.groupBy("id", "item").agg(F.count("*").alias("held"), F.count_if("alone").alias("matched"))
            .join(sizes, "item")
            .withColumn("matched", F.when(F.col("held") == F.col("windows"), F.expr("held - (held - matched) div 2"))
                        .otherwise(F.col("matched")))
            .withColumn("share", F.col("matched") / F.col("windows"))
            .where((F.col("matched") > 0) & (F.col("share") >= least_share))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "matched", "windows", "share"))
