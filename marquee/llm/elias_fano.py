"""Sorted sets of 64-bit keys in Elias-Fano form, searched many keys at a time.

The low bits of each key are packed side by side. The high bits are unary: a one for each
key and a zero wherever the high part grows, which takes about two bits a key. All arrays can be
memory-mapped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_U = np.uint64
_HALVES = [(_U(s), _U((1 << s) - 1)) for s in (32, 16, 8, 4, 2, 1)]


def _select(words: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Position of the ``nth`` one (from 0) in each 64-bit word."""
    words, nth, at = words.copy(), nth.astype(_U), np.zeros(len(words), dtype=_U)
    for half, mask in _HALVES:
        ones = np.bitwise_count(words & mask).astype(_U)
        beyond = nth >= ones
        nth -= np.where(beyond, ones, _U(0))
        step = np.where(beyond, half, _U(0))
        at += step
        words >>= step
    return at


@dataclass
class KeySet:
    """``meta`` holds the first and last key, the number of keys and of low bits."""

    meta: np.ndarray
    low: np.ndarray
    high: np.ndarray
    zeros: np.ndarray  # zeros before each word of ``high``

    @classmethod
    def of(cls, keys: np.ndarray) -> KeySet:
        """Encode ascending, different keys (one at least)."""
        n, rest = len(keys), keys - keys[0]
        bits = max(0, (int(rest[-1]) // n).bit_length() - 1)
        places = (rest >> _U(bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(-(-(int(places[-1]) + 2) // 64) * 64, dtype=bool)
        unary[places] = True
        high = np.packbits(unary, bitorder="little").view(_U)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))[:-1]])
        low = np.zeros(n * bits // 64 + 2, dtype=_U)
        if bits:
            values = rest & _U((1 << bits) - 1)
            at = np.arange(n, dtype=_U) * _U(bits)
            word, shift = (at >> _U(6)).astype(np.int64), at & _U(63)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[starts]] = np.bitwise_or.reduceat(values << shift, starts)
            over = shift + _U(bits) > 64
            low[word[over] + 1] |= values[over] >> (_U(64) - shift[over])
        return cls(np.array([keys[0], keys[-1], n, bits], dtype=_U), low, high, zeros)

    def packed(self) -> np.ndarray:
        """All parts in one array."""
        return np.concatenate([self.meta, self.low, self.high, self.zeros.astype(_U)])

    @classmethod
    def unpacked(cls, packed: np.ndarray) -> KeySet:
        """Views into an array made by ``packed``."""
        high = 4 + int(packed[2]) * int(packed[3]) // 64 + 2
        zeros = (high + len(packed)) // 2
        return cls(packed[:4], packed[4:high], packed[high:zeros], packed[zeros:].view(np.int64))

    def _low(self, at: np.ndarray) -> np.ndarray:
        bits = self.meta[3]
        at = at.astype(_U) * bits
        word, shift = (at >> _U(6)).astype(np.int64), at & _U(63)
        both = (self.low[word] >> shift) | ((self.low[word + 1] << _U(1)) << (_U(63) - shift))
        return both & ((_U(1) << bits) - _U(1))

    def _zero(self, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and bit of the ``nth`` zero (from 0)."""
        word = np.searchsorted(self.zeros, nth, "right") - 1
        return word, _select(~self.high[word], nth - self.zeros[word])

    def _bucket(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of keys whose high part is below ``high``, and of those not above it."""
        nth = high.astype(np.int64) - 1
        word, bit = self._zero(np.maximum(nth, 0))
        start = nth < 0
        ones = np.where(start, self.high[0], self.high[word])
        begin = np.where(start, 0, word * 64 + bit.astype(np.int64) - nth)
        # The keys of a bucket are the ones after its zero.
        after = np.where(start, ones, (ones >> bit) >> _U(1))
        run = np.bitwise_count(after & ~(after + _U(1))).astype(np.int64)
        end = begin + run
        over = np.flatnonzero(np.where(start, 0, bit.astype(np.int64) + 1) + run >= 64)
        word, bit = self._zero(nth[over] + 1)  # the next zero is in a later word
        end[over] = word * 64 + bit.astype(np.int64) - nth[over] - 1
        return begin, end

    def search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key's successor (the first key not below it), and whether it is equal."""
        first, last, n, bits = self.meta
        inside = (keys >= first) & (keys <= last)
        place = np.where(keys < first, 0, int(n))
        rest = keys[inside] - first
        high, low = rest >> bits, rest & ((_U(1) << bits) - _U(1))
        begin, end = self._bucket(high)
        stop = end.copy()
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) // 2
            below = self._low(middle) < low[open_]
            begin[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
            open_ = open_[begin[open_] < end[open_]]
        equal = np.zeros(len(keys), dtype=bool)
        equal[inside] = (begin < stop) & (self._low(np.minimum(begin, int(n) - 1)) == low)
        place[inside] = begin
        return place, equal

    def keys(self) -> np.ndarray:
        """All keys, decoded."""
        n = int(self.meta[2])
        places = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))
        at = np.arange(n)
        return (((places - at).astype(_U) << self.meta[3]) | self._low(at)) + self.meta[0]
