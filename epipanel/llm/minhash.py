"""Near-duplicate groups by b-bit MinHash.

Each document keeps the least value of its shingles under many hash functions.
Bands of whole minima propose candidates.  For everything after that only a few
low bits of each minimum remain, packed into a signature: the share of equal
places, corrected for those that agree by chance, estimates the similarity of
two sets.  Pairs that may link by this estimate are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.similar_sets import Chosen, link, names_of, shingle_sets
from epipanel.llm.words import mix, text_of
from epipanel.session import new_run_dir

#: Hash functions, and minima in a band: 51 bands miss a pair of similarity 0.8 once in 600 million.
HASHES, BAND = 256, 5
#: Low bits of each minimum that a signature keeps.
BITS = 2
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def minima(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The least hash of each non-empty set (a row) under each hash function (a column)."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * factor, at[:-1]) for factor in _FACTORS], axis=1)


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of minima; sets with equal minima in a band share its key."""
    bands = HASHES // BAND
    key = np.arange(1, bands + 1, dtype=np.uint64)[None, :]
    for k in range(BAND):
        key = mix(key + least[:, k:bands * BAND:BAND].astype(np.uint64))
    return key.view(np.int64)


def signatures(least: np.ndarray) -> np.ndarray:
    """The packed low bits of the minima: a row of 64-bit words for each set."""
    place = np.arange(HASHES, dtype=np.uint64) << np.uint64(32)
    low = (mix(least.astype(np.uint64) + place) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    bits = (low[:, :, None] >> np.arange(BITS, dtype=np.uint8)) & 1
    return np.packbits(bits.reshape(len(least), -1), axis=1, bitorder="little").view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity of signatures, row by row: equal places, less those that agree by chance."""
    differ = a ^ b
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / HASHES
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, run_dir: str, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles reach a Jaccard similarity of ``percent`` / 100.

    Words are lower-cased (A to Z).  A text with fewer words has one shingle,
    all of it; a null or blank text has none and links with nothing.  Returns
    one row for each input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links (null if all ids there
    are null).  Equal sets are compared once, however many there are.  The bands
    are laid out for ``percent`` of 80 or more; lower values lose links.
    Intermediate tables are written below ``run_dir``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Six standard deviations of the estimate at the threshold.
    equal = (percent / 100) * (1 - 2.0 ** -BITS) + 2.0 ** -BITS
    slack = 6 * np.sqrt(equal * (1 - equal) / HASHES) / (1 - 2.0 ** -BITS)

    def sets_in(column: pa.Array, wanted: Callable[[np.ndarray], np.ndarray], seen: set[int]):
        """By part: the sizes and names of all sets, which of them are wanted and new to ``seen``, and the shingles of these."""
        for first, part in text_of(column).parts():
            found, at = shingle_sets(part, width)
            size, node = np.diff(at), names_of(found, at, width)
            new = np.zeros(len(node), bool)
            once = np.unique(node, return_index=True)[1]
            once = once[(size[once] > 0) & wanted(node[once])]
            new[[i for i in once if node[i] not in seen]] = True
            seen.update(node[new].tolist())
            yield first, size, node, new, found[np.repeat(new, size)], np.concatenate([[0], np.cumsum(size[new])])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, size, node, new, own, at in sets_in(batch.column("text"), lambda node: np.ones(len(node), bool), seen):
                least = minima(own, at) if new.any() else np.zeros((0, HASHES), np.uint32)
                of = pa.array(np.cumsum(new) - 1, mask=~new)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, len(size)), "n": pa.array(size), "node": pa.array(node),
                                       "keys": _lists(band_keys(least)).take(of), "sketch": _lists(signatures(least)).take(of)})

    kind = dict(texts.dtypes)["doc_id"]
    texts.mapInArrow(describe, f"doc_id {kind}, n long, node long, keys array<long>, sketch array<long>").write.parquet(f"{run_dir}/documents")
    described = spark.read.parquet(f"{run_dir}/documents")

    # Dealt out once by key, for the count and for the join.
    keys = described.where("keys is not null").select("node", F.explode("keys").alias("key")).repartition("key")
    shared = keys.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y")
    keys.join(shared.select("key"), "key").select("key", "node").distinct().write.parquet(f"{run_dir}/members")
    members = spark.read.parquet(f"{run_dir}/members")
    (described.where("keys is not null").select("node", "sketch").join(members.select("node").distinct(), "node", "left_semi")
     .dropDuplicates(["node"]).write.parquet(f"{run_dir}/sketches"))

    def sets_of(nodes: DataFrame) -> DataFrame:
        """Reads the texts again, so that the shingles of all other documents are never stored."""
        chosen = spark.sparkContext.broadcast(Chosen(nodes))

        def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                for _, size, node, new, own, at in sets_in(batch.column("text"), chosen.value, seen):
                    yield pa.record_batch({"node": pa.array(node[new]), "n": pa.array(size[new]),
                                           "shingles": pa.array([own[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})
        return texts.select("text").mapInArrow(shingles, "node long, n long, shingles binary").dropDuplicates(["node"])

    labels = link(spark.read.parquet(f"{run_dir}/sketches"), members, sets_of, lambda a, b: estimate(a, b) + slack, percent, run_dir)

    grouped = (described.select("doc_id", "n", "node").join(labels, "node", "left")
               .select("doc_id", "n", F.coalesce("label", "node").alias("label")))
    smallest = grouped.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def one_of_each_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 in 100 of their two-word shingles; ``kept`` marks one of each group."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    groups = near_duplicates(docs, new_run_dir(spark, "one_of_each_group"), width=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
