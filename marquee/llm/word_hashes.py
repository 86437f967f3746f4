"""Vectorised hashing of words and word runs, for use inside Arrow functions.

A word is a maximal run of characters other than space and U+0009 to U+000D; the letters
A-Z count as a-z. A text becomes one 64-bit number per word, so later steps work on
integers. Long columns are read in spans cut between words, so memory stays at a few
megabytes plus eight bytes a word, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (splitmix64's finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _letter_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _letter_codes()
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, SPAN_BYTES), _powers(_BASE_INVERSE, SPAN_BYTES)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row begins; NULL reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def _spans(data: np.ndarray, breaks: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut ``data`` into spans that end after a gap, at a row's start or at the end."""
    start, n = 0, len(data)
    while start < n:
        end = min(start + SPAN_BYTES, n)
        if end < n:
            spaces = np.flatnonzero(gaps[data[start:end]])
            row = breaks[np.searchsorted(breaks, end, "right") - 1]
            cut = max(int(spaces[-1]) + start + 1 if len(spaces) else 0, int(row))
            while cut <= start:  # one word longer than a span: look ahead for its end
                ahead = np.flatnonzero(gaps[data[end:end + SPAN_BYTES]])
                row = int(breaks[np.searchsorted(breaks, end, "left")])
                found = min(end + int(ahead[0]) + 1 if len(ahead) else n, row)
                end = min(end + SPAN_BYTES, n)
                if found <= end or end == n:
                    cut = found
            end = cut
        yield start, end
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = SPACES) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each span of the bytes: where its words begin and end, and the span's start."""
    for start, end in _spans(data, offsets, gaps):
        gap = np.ones(end - start + 2, dtype=bool)
        gap[1:-1] = gaps[data[start:end]]
        inner = offsets[np.searchsorted(offsets, start, "right"):np.searchsorted(offsets, end, "left")]
        cut = np.zeros(end - start + 1, dtype=bool)  # a row's start parts words without a space
        cut[inner - start] = True
        begins = np.flatnonzero(~gap[1:] & (gap[:-1] | cut))
        ends = np.flatnonzero(~gap[:-1] & (gap[1:] | cut))
        yield begins, ends, start


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of the column's texts, and where each row's words begin.

    Returns ``(hashes, rows)``: the words of row ``i`` are ``hashes[rows[i]:rows[i + 1]]``.
    """
    return hash_words(*utf8(column))[:2]


def hash_words(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_hashes`` for raw bytes, with each word's first byte as a third result.

    ``gaps`` says for each of the 256 byte values whether it parts words.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begins, ends, at in word_spans(data, offsets, gaps):
        width = int(ends[-1]) if len(ends) else 0
        power, inverse = (_POWERS, _INVERSES) if width <= SPAN_BYTES else (
            _powers(_BASE, width), _powers(_BASE_INVERSE, width))
        sums = np.zeros(width + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[at:at + width]] * power[:width], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[begins]) * inverse[begins]))
        starts.append(begins + at)
    begins = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(begins, offsets), begins


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """A number for each run of ``n`` words of one text; a shorter text is one run, an
    empty one has none."""
    if len(words) == 0:
        return words
    n = min(n, len(words))
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out *= _BASE
        out += words[k:len(words) - n + 1 + k]
    return mix(out)


def slices(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each (one row at least)."""
    _, offsets = utf8(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end
