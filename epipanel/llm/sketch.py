"""A count-min sketch of corpus keys, merged from one partial sketch per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epipanel.llm.lookup import pack, unpack
from epipanel.llm.words import mix

_SALTS = (np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179))


class Repeated:
    """Tells which keys the sketch counts at least twice: every repeated key, and a few others."""

    def __init__(self, bits: list[np.ndarray], log2_cells: int):
        self.bits, self.log2_cells = bits, log2_cells

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for bits, cell in zip(self.bits, cells(keys, self.log2_cells)):
            found &= (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def cells(keys: np.ndarray, log2_cells: int) -> list[np.ndarray]:
    return [mix(keys ^ salt) >> np.uint64(64 - log2_cells) for salt in _SALTS]


def repeated_keys(docs: DataFrame, keys_of: Callable, expected: int, most_log2: int = 28, log2_block: int = 20) -> Repeated:
    """Count the keys of all rows and return the test for repeated ones.

    ``keys_of(batch)`` yields arrays of keys.  The sketch has eight cells for
    each of ``expected`` keys in both of its rows, but never more than
    2**most_log2, so that the test sent to all tasks has at most
    2 * 2**most_log2 / 8 bytes.  Beyond that size it lets more keys through
    and still loses none.
    """
    log2 = min(most_log2, max(log2_block, (8 * expected).bit_length()))
    low = np.uint64((1 << log2_block) - 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k for k in keys_of(batch)]
            keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
            for row, cell in enumerate(cells(keys, log2)):
                once, count = np.unique(cell, return_counts=True)
                cuts = np.flatnonzero(np.diff((once >> np.uint64(log2_block)).astype(np.int64), prepend=-1))
                ends = [*cuts[1:], len(once)]
                inner, twice = (once & low).astype(np.uint32), np.minimum(count, 2).astype(np.uint8)
                yield pa.record_batch({
                    "block": pa.array((once[cuts] >> np.uint64(log2_block)).astype(np.int64) * len(_SALTS) + row, pa.int64()),
                    "cells": pa.array([inner[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    "counts": pa.array([twice[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << log2_block, np.uint8)
        for batch in batches:
            for cell, count in zip(batch.column("cells"), batch.column("counts")):
                at = np.frombuffer(cell.as_buffer(), np.uint32)
                total[at] = np.minimum(total[at] + np.frombuffer(count.as_buffer(), np.uint8), 2)
        yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int64()),
                               "bits": pa.array([np.packbits(total > 1, bitorder="little").tobytes()], pa.binary())})

    merged = (docs.mapInArrow(partial, "block long, cells binary, counts binary")
              .groupBy("block").applyInArrow(merge, "block long, bits binary"))
    bits = [np.zeros(1 << log2 - 3, np.uint8) for _ in _SALTS]
    size = 1 << log2_block - 3
    for block, part in merged.toLocalIterator():
        at = block // len(_SALTS) * size
        bits[block % len(_SALTS)][at:at + size] = np.frombuffer(part, np.uint8)
    return Repeated(bits, log2)



class Frequent:
    """Tells which keys are far more frequent than a cell's usual load."""

    def __init__(self, above: np.ndarray):
        self.above, self.shift = above, np.uint64(64 - (len(above).bit_length() - 1))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self.above[mix(keys ^ _SALTS[0]) >> self.shift]


def frequent_keys(docs: DataFrame, keys_of: Callable, log2_cells: int = 21, least: int = 32, log2_block: int = 17) -> Frequent:
    """Count the keys of all rows in 2**log2_cells cells and mark the cells that stand out.

    A cell stands out when its count exceeds the mean by ``least`` and eight
    standard deviations of an even spread.  The table sent to all tasks has one
    byte for each cell, whatever the input's size.
    """
    shift, size = np.uint64(64 - log2_cells), 1 << log2_block

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << log2_cells, np.int64)
        for batch in batches:
            for keys in keys_of(batch):
                total += np.bincount((mix(keys ^ _SALTS[0]) >> shift).astype(np.int64), minlength=len(total))
        blocks = total.reshape(-1, size)
        yield pa.record_batch({"block": pa.array(np.arange(len(blocks))), "counts": pa.array([pack(b) for b in blocks], pa.binary())})

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += unpack(counts.as_py())
        yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int64()), "counts": pa.array([pack(total)], pa.binary())})

    merged = docs.mapInArrow(partial, "block long, counts binary").groupBy("block").applyInArrow(merge, "block long, counts binary")
    total = np.zeros(1 << log2_cells, np.int64)
    for block, counts in merged.toLocalIterator():
        total[block * size:(block + 1) * size] = unpack(bytes(counts))
    return Frequent(total > total.mean() + 8 * np.sqrt(total.mean()) + least)
