"""Score texts with an n-gram model that is a trie of Elias-Fano levels.

The first level holds the hashes of all words of the training texts; a word's place in it
is its number. The second holds word pairs as ``place of the first word * vocabulary + number
of the second``, the third triples as ``place of the pair * vocabulary + number of the third``.
These keys grow monotonically, so the successors of a context lie between two pointers into
the next level and a word is found by a search for its successor among them.

Probabilities are smoothed by the number of different successors of a context (Witten-Bell):
an n-gram keeps its share of its context, and each context the weight that it leaves to the
shorter n-gram. Both are kept as logarithms rounded to 16 bits.

All levels are cut into shards by ranges of keys with about equally many tokens, also
inside a very common context. Every shard is counted, encoded and written by one task.
Scoring tasks map the files into memory, so a model may be larger than an executor's
memory. From a store that cannot be mapped, a task reads shards as it needs them and holds
``HELD_BYTES`` of them at most.
"""

from __future__ import annotations

import io
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.elias_fano import KeySet
from marquee.llm.storage import store_of, written
from marquee.llm.word_hashes import mix, slices, word_hashes
from marquee.workspace import new_folder

#: Tokens that a task gathers before it passes counts on, and tokens of a shard of pairs.
GATHERED, SHARD_TOKENS = 1 << 22, 1 << 21
#: The end of a text, also the context of its first word.
END = mix(np.array([0xE0F], dtype=np.uint64))[0]
#: Bytes of text that are looked up at once: keys are searched shard by shard, so few large steps are cheaper.
LOOKED_UP = 1 << 22
STEPS = 4000  # of a rounded log10 probability
#: Bytes of shards that a process keeps from stores that cannot be mapped.
HELD_BYTES = 256 << 20
_held: OrderedDict[str, np.ndarray] = OrderedDict()


def _save(uri: str, **arrays: np.ndarray) -> None:
    store, path = store_of(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    for name, array in arrays.items():
        held = io.BytesIO()
        np.save(held, array)
        with store.open_output_stream(f"{path}.{name}.npy") as out:
            out.write(held.getbuffer())


@lru_cache(maxsize=1 << 14)
def _mapped(path: str) -> np.ndarray:
    return np.asarray(np.load(path, mmap_mode="r"))  # a plain view of the map is faster to index


def _load(uri: str, name: str) -> np.ndarray:
    store, path = store_of(f"{uri}.{name}.npy")
    if isinstance(store, pa.fs.LocalFileSystem):
        return _mapped(path)
    if path not in _held:
        with store.open_input_stream(path) as file:
            _held[path] = np.load(io.BytesIO(file.read()))
        while len(_held) > 1 and sum(x.nbytes for x in _held.values()) > HELD_BYTES:
            _held.popitem(last=False)
    _held.move_to_end(path)
    return _held[path]


@dataclass(frozen=True)
class Level:
    """The shards of a level in the order of their keys."""

    paths: tuple[str, ...]
    firsts: np.ndarray
    places: np.ndarray  # keys before each shard, then all

    def shard(self, k: int) -> KeySet:
        return KeySet.unpacked(_load(self.paths[k], "keys"))

    def find(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        """For ascending keys: the successor's place, whether it is equal, and its values if so."""
        place, equal = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        values = [np.zeros(len(keys), np.int64) for _ in names]
        cuts = np.searchsorted(keys, self.firsts[1:])
        for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
            if a < b:
                at, equal[a:b] = self.shard(k).search(keys[a:b])
                place[a:b] = at + self.places[k]
                for name, value in zip(names, values):
                    value[a:b][equal[a:b]] = _load(self.paths[k], name)[at[equal[a:b]]]
        return [place, equal, *values]

    def between(self, first: int, last: int, name: str) -> np.ndarray:
        """Values of the keys at the places ``first`` to ``last``."""
        a, b = np.searchsorted(self.places, [first, last], "right") - 1
        return np.concatenate([_load(self.paths[k], name)[max(0, first - self.places[k]):last + 1 - self.places[k]]
                               for k in range(a, b + 1)]).astype(np.int64)

    def successors(self, first: int, last: int, size: int) -> np.ndarray:
        """How many different words follow each of the contexts ``first`` to ``last``."""
        out = np.zeros(last - first + 1, np.int64)
        begin, end = np.searchsorted(self.firsts, np.array([first * size, (last + 1) * size], np.uint64), "left")
        for k in range(max(0, begin - 1), end):
            shard = self.shard(k)
            low, high = (int(x) // size - first for x in shard.meta[:2])
            if low == high:  # one context fills the shard
                if 0 <= low < len(out):
                    out[low] += int(shard.meta[2])
            else:
                context = (shard.keys() // np.uint64(size)).astype(np.int64) - first
                out += np.bincount(context[(context >= 0) & (context < len(out))], minlength=len(out))
        return out


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text begins."""
    words, rows = word_hashes(column)
    return np.insert(words, rows[1:], END), rows[:-1] + np.arange(len(column))


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending keys as differences; bytes of equal weight lie together, as they compress."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = [x.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes() for x in (steps, counts)]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpack(block: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(block, 16 * n, codec="zstd", asbytes=True), np.uint8).reshape(2, 8, n)
    steps, counts = (np.ascontiguousarray(x.T).view(np.uint64).ravel() for x in planes)
    return np.cumsum(steps, dtype=np.uint64), counts


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _gather(keys_of: Callable[[np.ndarray], np.ndarray], bounds: np.ndarray):
    """Count keys within a task and give a block for each shard."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def blocks() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            cuts = [0, *np.searchsorted(keys, bounds[1:]), len(keys)]
            rows = [(k, b - a, _pack(keys[a:b], counts[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows), (pa.int32(), pa.int64(), pa.binary()))], ["shard", "n", "block"])

        for batch in batches:
            for start, end in slices(batch.column(0), LOOKED_UP):
                held.append(keys_of(tokens(batch.column(0).slice(start, end - start))[0]))
                size += len(held[-1])
                if size >= GATHERED:
                    yield blocks()
                    held, size = [], 0
        if size:
            yield blocks()
    return gather


def _encode(folder: str):
    """Merge the blocks of one shard and write it."""
    def encode(table: pa.Table) -> pa.Table:
        parts = [_unpack(b.as_py(), n.as_py()) for b, n in zip(table["block"], table["n"])]
        keys, counts = _sums(*(np.concatenate(x) for x in zip(*parts)))
        path = f"{folder}/{uuid.uuid4().hex}"
        _save(path, keys=KeySet.of(keys).packed(), counts=counts.astype(np.min_scalar_type(counts.max())))
        return pa.table({"shard": table["shard"][:1], "path": [path], "first": pa.array(keys[:1].view(np.int64)),
                         "last": pa.array(keys[-1:].view(np.int64)), "n": [len(keys)], "tokens": [int(counts.sum())]})
    return encode


def _level(texts: DataFrame, keys_of, bounds: np.ndarray, purpose: str) -> tuple[Level, list]:
    folder = new_folder(texts.sparkSession, purpose)
    blocks = texts.mapInArrow(_gather(keys_of, bounds), "shard int, n long, block binary")
    shards = sorted(written(blocks.groupBy("shard").applyInArrow(
        _encode(folder), "shard int, path string, first long, last long, n long, tokens long"), f"{purpose}-shards").collect())
    firsts = np.array([r["first"] for r in shards], np.int64).view(np.uint64)
    return Level(tuple(r["path"] for r in shards), firsts, np.cumsum([0, *(r["n"] for r in shards)])), shards


def _codes(shares: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(shares) * STEPS), 65535).astype(np.uint16)


@dataclass(frozen=True)
class Model:
    words: Level
    pairs: Level
    triples: Level
    total: int  # tokens of the training texts

    @property
    def size(self) -> int:
        return int(self.words.places[-1])

    def score(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, unigram and model log10 probabilities of the tokens of whole texts."""
        different, where = np.unique(found, return_inverse=True)
        number, known, count, weight = (x[where] for x in self.words.find(different, "counts", "weights"))
        single = (count + 1) / (self.total + self.size + 1)  # 0 is any unknown word

        def longer(level: Level, context, usable, weight, shorter, *names):
            """Probabilities after a longer context; ``context`` and the next two belong to the token before."""
            # An end stands before the first token, and the last token is one.
            context, usable, weight = (np.roll(x, 1) for x in (context, usable, weight))
            left = np.where(usable, 10.0 ** (-weight / STEPS), 1.0) * shorter
            both = np.flatnonzero(usable & known)
            keys, of = np.unique(_keys(context[both], number[both], self.size), return_inverse=True)
            out = [np.zeros(len(found), np.int64) for _ in range(3 + len(names))]
            for all_, some in zip(out, level.find(keys, "shares", *names)):
                all_[both] = some[of]
            place, seen, share, *values = out
            return np.where(seen, 10.0 ** (-share / STEPS), 0.0) + left, place, seen.astype(bool), *values

        second, pair, seen, weight = longer(self.pairs, number, known, weight, single, "weights")
        # A triple is only known if its last two words are a known pair.
        known = seen
        third, *_ = longer(self.triples, pair, seen & (found != END), weight, second)
        return count, np.log10(single), np.log10(third)


def _keys(context: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
    return context.astype(np.uint64) * np.uint64(size) + number.astype(np.uint64)


def _starts(contexts: Level, size: int, shard_tokens: int):
    """Keys at which shards of the next level may begin, with the tokens up to the next one."""
    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                counts = _load(contexts.paths[k], "counts").astype(np.int64)
                at = np.union1d([0], np.flatnonzero(np.diff(np.cumsum(counts) // shard_tokens, prepend=0)))
                out = []
                for start, tokens_ in zip(at.tolist(), np.add.reduceat(counts, at).tolist()):
                    # A very common context is cut by its successors.
                    pieces, place = -(-int(counts[start]) // shard_tokens), int(contexts.places[k]) + start
                    out += [(place * size + size * p // pieces, tokens_ // pieces) for p in range(pieces)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], ["start", "tokens"])
    return starts


def _smooth(contexts: Level, level: Level, size: int):
    """Write the shares of the n-grams of ``level``, and the weights that their contexts leave to shorter ones."""
    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                if k < len(contexts.paths):
                    first, last = int(contexts.places[k]), int(contexts.places[k + 1]) - 1
                    followers = level.successors(first, last, size)
                    weights = followers / (contexts.between(first, last, "counts") + followers)
                    _save(contexts.paths[k], weights=_codes(np.where(followers > 0, weights, 1.0)))
                if k < len(level.paths):
                    context = (level.shard(k).keys() // np.uint64(size)).astype(np.int64)
                    first, last = int(context[0]), int(context[-1])
                    totals = contexts.between(first, last, "counts") + level.successors(first, last, size)
                    _save(level.paths[k], shares=_codes(_load(level.paths[k], "counts") / totals[context - first]))
            yield batch
    return smooth


def _next_level(texts: DataFrame, contexts: Level, size: int, shard_tokens: int, keys_of, purpose: str) -> Level:
    """The n-grams that are one word longer than ``contexts``, smoothed."""
    if int(contexts.places[-1]) * size >= 1 << 63:
        raise OverflowError(f"{contexts.places[-1]} contexts of {size} words exceed 64-bit keys; train on fewer texts")
    each = lambda n: texts.sparkSession.range(n).repartition(n).select("id")
    starts = each(len(contexts.paths)).mapInArrow(_starts(contexts, size, shard_tokens), "start long, tokens long").collect()
    bounds, held = [], shard_tokens
    for start, tokens_ in sorted(starts):  # small neighbours share a shard
        if held + tokens_ > shard_tokens:
            bounds.append(start)
            held = 0
        held += tokens_
    level, _ = _level(texts, keys_of, np.array(bounds, np.uint64), purpose)
    each(max(len(contexts.paths), len(level.paths))).mapInArrow(_smooth(contexts, level, size), "id long").count()
    return level


def train(texts: DataFrame, shards: int, shard_tokens: int = SHARD_TOKENS) -> Model | None:
    """Count all words, pairs and triples of the column ``text``; None without any text."""
    bounds = np.array([(k << 64) // shards for k in range(shards)], dtype=np.uint64)
    words, found = _level(texts, lambda t: t, bounds, "model-words")
    if not found:
        return None
    size = int(words.places[-1])

    def pair_keys(of: np.ndarray) -> np.ndarray:
        different, where = np.unique(of, return_inverse=True)
        number = words.find(different)[0][where]
        return _keys(np.roll(number, 1), number, size)  # texts end as they begin, with an end

    pairs = _next_level(texts, words, size, shard_tokens, pair_keys, "model-pairs")

    def triple_keys(of: np.ndarray) -> np.ndarray:
        keys = pair_keys(of)
        different, where = np.unique(keys, return_inverse=True)
        inner = np.flatnonzero(of[:-1] != END)  # triples lie within a text
        return _keys(pairs.find(different)[0][where[inner]], keys[inner + 1] % np.uint64(size), size)

    triples = _next_level(texts, pairs, size, shard_tokens, triple_keys, "model-triples")
    return Model(words, pairs, triples, sum(r["tokens"] for r in found))


def _score(model: Model | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(2), LOOKED_UP):
                found, rows = tokens(batch.column(2).slice(start, end - start))
                count, base, own = model.score(found) if model else (np.zeros((3, len(found))))
                sums = [np.add.reduceat(x, rows) for x in (np.ones(len(found), np.int64), (count > 0).astype(np.int64),
                                                           base.astype(float), own.astype(float))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k).slice(start, end - start) for k in (0, 1)] + [pa.array(x) for x in sums],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def log_probabilities(docs: DataFrame, is_training: Column, id_col: str = "doc_id",
                      text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Log10 probability of every whole text under a model of the training texts.

    Tokens are the words, parted by white space with A-Z as a-z, then one end. Returns a row
    per row of ``docs``: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training texts hold), ``train_tokens``, ``base_score`` (single words with one added to
    each count) and ``score`` (the model's). NULL texts are empty ones; rows for which
    ``is_training`` is NULL are held out. Without training texts all probabilities are 1.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       (~F.coalesce(is_training, F.lit(False))).alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    model = train(training, max(1, rows.rdd.getNumPartitions()), shard_tokens)
    scored = rows.mapInArrow(_score(model), "id long, held_out boolean, n_tokens long, n_known long, "
                                            "base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(model.total if model else 0).cast("long").alias("train_tokens"), "base_score", "score")
