"""Corpus-wide facts about many small keys, without a row for each key.

Documents are dealt into chunks of bounded size.  Each chunk asks once for
each distinct key it holds, in packed arrays that are cut by key range into
shards.  A shard merges what all chunks say about its keys and sends each
chunk the merged values in the order in which it asked.  So a key that a
third of all documents hold reaches its shard once from each chunk, and
neither a document nor a key is ever gathered in one place with all others.
Every step is a Spark shuffle of the input or of written tables, so a lost
executor costs a recomputation of its parts only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KINDS = [np.dtype(x) for x in ("u1", "u2", "u4", "i8", "u8")]


def pack(values: np.ndarray) -> bytes:
    """Integers in the narrowest type that holds them all, headed by that type's number."""
    low, high = (int(values.min()), int(values.max())) if len(values) else (0, 0)
    k = next(i for i, d in enumerate(_KINDS) if np.iinfo(d).min <= low and high <= np.iinfo(d).max)
    return bytes([k]) + values.astype(_KINDS[k]).tobytes()


def unpack(blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, _KINDS[blob[0]], offset=1)


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def deal(docs: DataFrame, total: int, text: str, chunk_bytes: int, apart: Column | None = None) -> DataFrame:
    """Add ``chunk``: about ``chunk_bytes`` of text share a number.  Equal rows always do.

    Rows with different values of the small integer ``apart`` never do.
    """
    n = max(1, -(-total // chunk_bytes))
    spread = F.pmod(F.xxhash64(*docs.columns), F.lit(n))
    return docs.withColumn("chunk", spread if apart is None else spread * 8 + apart)


def ask(chunked: DataFrame, keys_of: Callable, merge: np.ufunc, total_keys: int, shard_keys: int = 2_000_000,
        tally: Callable | None = None) -> DataFrame:
    """For each chunk and shard, the merged values of the keys that the chunk holds.

    ``keys_of(table)`` returns the sorted distinct keys of a chunk and their
    values, one array or several.  ``merge`` (such as np.add or np.minimum)
    joins the values of a key from different chunks.  ``tally(keys, *merged)``,
    if given, makes one list of integers over the distinct keys of each shard;
    it comes in a row of its own, whose chunk is null.
    """
    bits = max(1, -(-total_keys // shard_keys) - 1).bit_length()
    columns = "chunk long, shard long, keys binary, vals array<binary>"

    def request(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, *values = keys_of(table)
        shard = (keys >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        ends = [*cuts[1:], len(keys)]
        return pa.table({
            "chunk": pa.array([key[0].as_py()] * len(cuts), pa.int64()), "shard": pa.array(shard[cuts], pa.int64()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "vals": pa.array([[pack(v[a:b]) for v in values] for a, b in zip(cuts, ends)], pa.list_(pa.binary()))})

    def settle(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
        told = table["vals"].to_pylist()
        keys = np.concatenate(asked)
        order = np.argsort(keys, kind="stable")
        new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        place = np.empty(len(keys), np.int64)
        place[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        merged = [merge.reduceat(np.concatenate([unpack(t[k]).astype(np.int64) for t in told])[order], first)[place]
                  for k in range(len(told[0]))]
        if tally:
            once = order[first]
            rows = pa.table({"chunk": pa.array([None], pa.int64()), "shard": table["shard"][:1],
                             "vals": pa.array([[pack(np.array(tally(keys[once], *(m[once] for m in merged))))]], pa.list_(pa.binary()))})
        cuts = np.cumsum([0, *map(len, asked)])
        told_back = pa.table({"chunk": table["chunk"], "shard": table["shard"],
                              "vals": pa.array([[pack(m[a:b]) for m in merged] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.binary()))})
        return pa.concat_tables([told_back, rows]) if tally else told_back

    requests = chunked.groupBy("chunk").applyInArrow(request, columns)
    return requests.groupBy("shard").applyInArrow(settle, "chunk long, shard long, vals array<binary>")


def answers_of(table: pa.Table) -> list[np.ndarray]:
    """The merged values that one chunk got, in the order of its sorted keys."""
    parts = [row["vals"] for row in table.select(["shard", "vals"]).sort_by("shard").to_pylist()]
    return [np.concatenate([unpack(p[k]) for p in parts]).astype(np.int64) for k in range(len(parts[0]))] if parts else []
