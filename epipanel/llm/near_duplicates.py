"""Exact Jaccard self-join of documents on their word shingles, by regions and pivots.

Almost all pairs of documents share nothing and lie at distance 1, so distances
to a few pivots cannot tell them apart.  Regions therefore come first from
slices of the shingle universe: two sets that differ in at most h shingles
agree on one of h + 1 slices, so linked documents always meet in a region.
Shingles that very many documents share stay out of the slices, so strangers
hardly ever meet.  Within the regions each document then belongs to the
cell of its nearest pivot.  By the triangle inequality, two documents of a cell
can only link if they lie about as far from its pivot; this and the parities of
their shingles decide which are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm import lookup
from epipanel.llm.similar_sets import link, names_of, shingle_sets
from epipanel.llm.sketch import frequent_keys, repeated_keys
from epipanel.llm.words import Spans, mix, split_words, text_of, within
from epipanel.session import new_run_dir, shuffles_removed


def parities(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Four 64-bit words for each set: bit k tells whether an odd number of its shingles fall on k.

    Two sets differ in at least as many shingles as their words differ in bits.
    """
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    odd = np.bincount(doc * 256 + (mix(found) & np.uint64(255)).astype(np.int64), minlength=256 * (len(at) - 1)) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, 256), axis=1).view(np.int64)


class Slices:
    """Keys on which two sets agree whenever their Jaccard similarity is at least ``percent`` / 100.

    Sizes fall into classes.  Sets of a class, and larger ones that may link
    with it, are cut into more slices than they can have differences.  Common
    shingles are left out, which cannot add a difference.  A set that leaves
    too many slices empty also gives its first shingles, rare ones before
    common ones and then by hash, enough for two such sets to share one.
    """

    def __init__(self, percent: int, ratio: float = 1.6):
        self.percent, bounds = percent, [1]
        while bounds[-1] < 1 << 40:
            # A class is wide enough for all larger partners of the class below.
            bounds.append(max(bounds[-1] + 1, int(bounds[-1] * ratio), bounds[-1] * 100 // percent))
        self.low = np.array(bounds)
        most = self.low[1:] - 1  # shingles in the largest set of each class
        larger = most * 100 // percent
        self.differences = (100 - percent) * (most + larger) // (100 + percent)
        self.slices = self.differences + 1 + self.differences // 12

    def keys(self, found: np.ndarray, at: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key and the document that gives it."""
        sizes = np.diff(at)
        own = np.searchsorted(self.low, sizes, "right") - 1
        doc = np.repeat(np.arange(len(sizes)), sizes)
        value, draw = mix(found + np.uint64(7)), mix(found) >> np.uint64(32)
        before = np.concatenate([[0], np.cumsum(common)])
        rare = sizes - np.diff(before[at])
        earlier = before[:-1] - before[at[:-1]][doc]
        rank = np.where(common, rare[doc] + earlier, np.arange(len(found)) - at[doc] - earlier)
        keys, owners = [], []
        for back in (0, 1):
            kind = own - back
            use = (sizes > 0) & (kind >= 0)
            if back:
                use &= sizes * self.percent < self.low[own] * 100
            n = np.where(use, self.slices[kind], 0)
            base, taken = np.concatenate([[0], np.cumsum(n)]), use[doc] & ~common
            place = base[doc[taken]] + (draw[taken] * n[doc[taken]].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total = np.zeros(base[-1], np.uint64)
            np.add.at(total, place, value[taken])
            of = np.repeat(np.arange(len(sizes)), n)
            name = (kind[of] * (1 << 40) + np.arange(base[-1]) - base[of]).astype(np.uint64)
            full = total != 0
            keys.append(mix(total[full] ^ mix(name[full])))
            owners.append(of[full])
            few = use & (np.bincount(of[full], minlength=len(sizes)) <= self.differences[kind])
            lead = few[doc] & (rank <= sizes[doc] - -(-sizes[doc] * self.percent // 100))
            keys.append(mix(found[lead] + kind[doc[lead]].astype(np.uint64)))
            owners.append(doc[lead])
        return np.concatenate(keys), np.concatenate(owners)


def _compare(sets: DataFrame) -> DataFrame:
    """Each set ``a`` that has another one as pivot, ``b``, with their numbers of common and of all shingles."""
    own = sets.where("pivot <> node").select(F.col("node").alias("a"), F.col("pivot").alias("b"), F.col("shingles").alias("x"))
    joined = own.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                sizes.append((common, len(both) - common))
            common, union = zip(*sizes) if sizes else ((), ())
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"),
                                   "common": pa.array(common, pa.int64()), "total": pa.array(union, pa.int64())})

    return joined.mapInArrow(count, "a long, b long, common long, total long")


def near_duplicates(docs: DataFrame, run_dir: str, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", chunk_bytes: int = 12 << 20) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles reach a Jaccard similarity of ``percent`` / 100.

    Words are lower-cased.  A text with fewer words has one shingle, all of
    it; a null or blank text has none and links with nothing.  Returns one row
    per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links (null if all ids there are null).  Equal
    texts are compared once, however many there are.  Intermediate tables are
    written below ``run_dir``.
    """
    spark, slices = docs.sparkSession, Slices(percent)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    total = lookup.text_bytes(texts, "text")

    def shingles_of(batch: pa.RecordBatch):
        for _, part in text_of(batch.column(0)).parts():
            hashes, at = split_words(part, fold_case=True)
            starts = within(at, width)
            yield Spans(hashes).hash(starts, starts + width)

    frequent = spark.sparkContext.broadcast(frequent_keys(texts.select("text"), shingles_of))

    def given(column):
        for first, part in text_of(column).parts():
            found, at = shingle_sets(part, width)
            yield first, found, at, names_of(found, at, width), *slices.keys(found, at, frequent.value(found))

    def once(batch: pa.RecordBatch):
        """Keys of different sets: copies within a batch count once."""
        for _, _, _, node, keys, owner in given(batch.column(0)):
            yield keys[np.isin(owner, np.unique(node, return_index=True)[1])]

    sketch = repeated_keys(texts.select("text"), once, expected=total // 22)
    repeated = spark.sparkContext.broadcast(sketch)

    def asked(table: pa.Table):
        return ((*x[:4], x[4][keep], x[5][keep]) for x in given(table["text"]) for keep in [repeated.value(x[4])])

    def keys(table: pa.Table):
        # Shingles take far more memory than the keys, and are not held here.
        parts = [(node, key, node[owner]) for _, _, _, node, key, owner in asked(table)]
        found = np.concatenate([x[1] for x in parts] + [x[0].astype(np.uint64) for x in parts])
        node = np.concatenate([x[2] for x in parts] + [x[0] for x in parts])
        order = np.argsort(found, kind="stable")
        new = np.flatnonzero(np.diff(found[order], prepend=~found[order[:1]]) != 0)
        chunk = np.full(len(new), table["chunk"][0].as_py(), np.int64)
        return found[order[new]], np.minimum.reduceat(node[order], new), np.minimum.reduceat(~node[order], new), chunk

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts, told = list(asked(table)), lookup.answers_of(answers)
        names = np.unique(np.concatenate([x[4] for x in parts] + [x[3].astype(np.uint64) for x in parts]))
        n, nodes, shingles, regions, pivot, parity, seen = [], [], [], [], [], [], set()
        for _, found, at, node, key, owner in parts:
            place = np.searchsorted(names, key)
            least, most = told[0][place], ~told[1][place]
            shared = least != most
            key, least, owner = key[shared], least[shared], owner[shared]
            order = np.argsort(owner, kind="stable")
            key, least, cut = key[order], least[order], np.searchsorted(owner[order], np.arange(len(node) + 1))
            odd = parities(found, at)
            first_chunk = told[2][np.searchsorted(names, node.astype(np.uint64))]
            for i, v in enumerate(node.tolist()):
                a, b = cut[i], cut[i + 1]
                mine = b > a and first_chunk[i] == table["chunk"][0].as_py() and v not in seen
                if mine:
                    seen.add(v)
                    near, votes = np.unique(least[a:b], return_counts=True)
                    pivot.append(int(near[np.argmax(votes * (near != v))]))
                    parity.append(odd[i])
                    shingles.append(found[at[i]:at[i + 1]].tobytes())
                    regions.append(np.unique(key[a:b]).astype(np.int64))
                else:
                    for column in (pivot, parity, shingles, regions):
                        column.append(None)
                n.append(int(at[i + 1] - at[i]))
                nodes.append(v)
        return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array(n, pa.int64()), "node": pa.array(nodes, pa.int64()),
                         "pivot": pa.array(pivot, pa.int64()),
                         "parity": pa.array(parity, pa.list_(pa.int64())), "shingles": pa.array(shingles, pa.binary()),
                         "regions": pa.array(regions, pa.list_(pa.int64()))})

    chunked = lookup.deal(texts, total, "text", chunk_bytes)
    answers = lookup.ask(chunked, keys, np.minimum, total_keys=total // 80)
    ids = dict(texts.dtypes)["doc_id"]
    with shuffles_removed(spark):
        (chunked.groupBy("chunk").cogroup(answers.groupBy("chunk"))
         .applyInArrow(describe, f"doc_id {ids}, n_shingles long, node long, pivot long, parity array<long>, shingles binary, regions array<long>")
         .write.parquet(f"{run_dir}/documents"))
        described = spark.read.parquet(f"{run_dir}/documents")
        labels = _link(described.where("pivot is not null"), run_dir, percent)

    grouped = (described.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    smallest = grouped.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _link(sets: DataFrame, run_dir: str, percent: int) -> DataFrame:
    """Component labels of all sets that link with another one."""
    spark, apart = sets.sparkSession, 1_000_000
    _compare(sets).write.parquet(f"{run_dir}/cells")
    cells = spark.read.parquet(f"{run_dir}/cells").select(
        F.col("a").alias("node"), F.col("b").alias("cell"), F.floor((1 - F.col("common") / F.col("total")) * apart).alias("far"))
    # The distance to the pivot, in millionths; a set without another pivot is its own.
    place = F.array("n_shingles", F.coalesce("cell", "node"), F.coalesce("far", F.lit(0).cast("long")))
    sets.select("node", "n_shingles", "parity").join(cells, "node", "left").select(
        "node", F.concat("parity", place).alias("sketch")).write.parquet(f"{run_dir}/sketches")

    def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The similarity of two sets if they differ no more than their parities do, or 0 where their distances to one pivot exclude a link."""
        differ = np.bitwise_count(a[:, :4] ^ b[:, :4]).sum(axis=1, dtype=np.int64)
        m, x, f = a[:, 4:].astype(np.int64).T
        n, y, g = b[:, 4:].astype(np.int64).T
        excluded = (x == y) & (np.abs(f - g) > apart * (100 - percent) // 100 + 1)
        # Sets of very different sizes differ in that many shingles at least.
        differ = np.maximum(differ, np.abs(m - n))
        return np.where(excluded, 0.0, (m + n - differ) / (m + n + differ))

    def sets_of(nodes: DataFrame) -> DataFrame:
        return sets.join(nodes, "node", "left_semi").select("node", F.col("n_shingles").alias("n"), "shingles")

    members = sets.select("node", F.explode("regions").alias("key"))
    return link(spark.read.parquet(f"{run_dir}/sketches"), members, sets_of, likeness, percent, run_dir)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "near_duplicate_groups"),
                           width=4, percent=85)
