"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a maximal run of characters other than space and the five ASCII
control characters tab to carriage return.  These are single bytes in UTF-8,
so columns are split on their raw bytes, without a Python loop per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The pattern of one word, for Spark and Python regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, modulo 2**64, of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))])
                        for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers[0][:n], _powers[1][:n]


class Spans:
    """Hashes of any span of a sequence, from one prefix sum: equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of ``length`` elements, by its start."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length])


@dataclass
class Text:
    """The UTF-8 bytes of some documents: those of document i lie at offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray

    def document(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def parts(self, most: int = 1 << 20) -> Iterator[tuple[int, Text]]:
        """Runs of whole documents of about ``most`` bytes, so that work arrays stay small."""
        first = 0
        while first < len(self):
            last = int(np.searchsorted(self.offsets, self.offsets[first] + most, "right")) - 1
            last = min(max(last, first + 1), len(self))
            at = self.offsets[first:last + 1]
            yield first, Text(self.data[at[0]:at[-1]], at - at[0])
            first = last


def text_of(column: pa.ChunkedArray | pa.Array) -> Text:
    """The bytes of a text column; null counts as the empty text."""
    flat = column.cast(pa.large_string()).fill_null("")
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    if isinstance(flat, pa.ChunkedArray):
        flat = pa.concat_arrays(flat.chunks)
    if not len(flat):
        return Text(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, at, data = flat.buffers()
    offsets = np.frombuffer(at, np.int64)[flat.offset:flat.offset + len(flat) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Text(raw[offsets[0]:offsets[-1]], offsets - offsets[0])


def split_words(text: Text, fold_case: bool = False, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and, by document, where its words begin in that list.

    ``fold_case`` hashes A to Z as a to z.  ``between`` marks the bytes that separate words.
    """
    inside = ~between[text.data]
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = text.offsets[1:-1]
    before[cuts[cuts < len(inside)]] = False
    after[cuts[cuts > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = Spans((_BYTE_FOLDED if fold_case else _BYTE)[text.data]).hash(start, end)
    return hashes, np.searchsorted(start, text.offsets)


def byte_values(text: Text) -> np.ndarray:
    return _BYTE[text.data]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by the first one's position."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def within(offsets: np.ndarray, length: int) -> np.ndarray:
    """Starts of all spans of ``length`` elements that stay inside one document."""
    total, sizes = int(offsets[-1]), np.diff(offsets)
    ok = np.zeros(total + 1, np.int32)
    long = sizes >= length
    ok[offsets[:-1][long]] += 1
    ok[offsets[1:][long] - length + 1] -= 1
    return np.flatnonzero(np.cumsum(ok[:-1]) > 0)


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start`` and have ``size`` places."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def covered(total: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``total`` positions lie in a span of ``length`` that begins at one of the distinct ``starts``."""
    edge = np.zeros(total + 1, np.int32)
    edge[starts] += 1
    edge[starts + length] -= 1
    return np.cumsum(edge[:-1]) > 0
