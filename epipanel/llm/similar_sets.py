"""Exact links between similar sets that meet under some key, without a row for every pair.

Sets that share a key are compared by small sketches inside tasks.  Each first
looks for its likeliest partner; that joins nearly all of a large group of near
copies.  Components that may still link by their sketches form a family.  In it,
all sets but those of its largest component are compared in full with all sets
of other components, so no link is lost.  Keys and families of any size are cut
into tiles that fit a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.components import components, forest
from epipanel.llm.words import Spans, Text, mix, split_words, spread

_NAME = np.uint64((1 << 62) - 1)
#: likeness(a, b): for rows of two sketch matrices, the greatest similarity that they allow.
Likeness = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(part: Text, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each document, and where each document's begin.

    A text with fewer than ``width`` words has one shingle, all of it.
    """
    hashes, at = split_words(part, fold_case=True)
    sizes = np.diff(at)
    count = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    first = np.repeat(at[:-1] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    doc = np.repeat(np.arange(len(sizes)), count)
    found = Spans(hashes).hash(first, first + np.minimum(width, sizes)[doc])
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.searchsorted(doc[new], np.arange(len(sizes) + 1))


def names_of(found: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """A positive number for each set, the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(found ^ np.uint64(width)))])
    return (mix(sums[at[1:]] - sums[at[:-1]]) & _NAME).astype(np.int64)


def _screen(members: DataFrame, sketches: DataFrame, likeness: Likeness, percent: int, nearest: bool, tile_rows: int = 8_000,
            task_rows: int = 300_000) -> DataFrame:
    """Links that the sketches allow between sets that share a key and have different labels.

    ``members`` has ``key``, ``node`` and ``label``.  With ``nearest``, returns
    each set ``a`` with its likeliest partner ``b``.  Else ``a`` and ``b`` are
    labels: links enough to connect all labels that may link.
    """
    def pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tile, node, label = (table[c].to_numpy() for c in ("tile", "node", "label"))
        flat = table["sketch"].combine_chunks()
        sketch = flat.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64).reshape(len(tile), -1)
        end = np.searchsorted(tile, tile, "right")
        names, own = np.unique(label, return_inverse=True)
        best, partner = np.zeros(len(tile)), np.full(len(tile), -1)
        group, held, waiting, row, step = own, [], 0, np.arange(len(tile)), 0
        while len(row):
            step += 1
            row = row[end[row] > row + step]
            a = row[group[row] != group[row + step]]
            b = a + step
            like = likeness(sketch[a], sketch[b])
            keep = like * 100 >= percent
            a, b, like = a[keep], b[keep], like[keep]
            if nearest:
                # Within one step every row occurs once as a and once as b.
                for x, y in ((a, b), (b, a)):
                    more = like > best[x]
                    best[x[more]], partner[x[more]] = like[more], y[more]
                continue
            held.append((group[a], group[b]))
            waiting += len(a)
            if waiting and (waiting > len(tile) // 4 or not len(row)):
                # Labels that are connected by now need no more links.
                to = np.arange(len(names))
                hung, root = forest(*map(np.concatenate, zip(*held)))
                to[hung] = root
                group, held, waiting = to[group], [], 0
        if nearest:
            found = np.flatnonzero(partner >= 0)
            return pa.table({"a": node[found], "b": node[partner[found]], "like": best[found]})
        a, b = np.unique(np.stack([own, group])[:, own != group], axis=1)
        return pa.table({"a": names[a], "b": names[b], "like": np.zeros(len(a))})

    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    parts = F.ceil(F.col("n") / tile_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiled = members.join(sizes.select("key", parts.alias("parts")), "key").select("node", "label", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.xxhash64("key", F.least(own, q), F.greatest(own, q)))).alias("tile"))
    tasks = max(1, -(-(sizes.agg(F.sum(F.col("n") * parts)).first()[0] or 0) // task_rows))
    found = (tiled.join(sketches, "node").withColumn("task", F.pmod(F.xxhash64("tile"), F.lit(tasks)))
             .groupBy("task").applyInArrow(pairs, "a long, b long, like double"))
    if nearest:
        return found.groupBy("a").agg(F.max(F.struct("like", "b")).alias("best")).select("a", "best.b")
    return found.select("a", "b")


def _confirm(asked: DataFrame, held: DataFrame, sets: DataFrame, percent: int, task_shingles: int = 2_000_000) -> DataFrame:
    """Links (``a``, ``b``) between the sets asked for and those held in the same ``group``, compared in full.

    Both tables have ``group``, ``node`` and ``label``.  Sets of the same label
    are not compared, and a set that links with several of a label gets one link.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("asks", "ascending")])
        tile, asks, node, label = (table[c].to_numpy() for c in ("tile", "asks", "node", "label"))
        blob, cuts, out = table["shingles"].combine_chunks(), np.flatnonzero(np.diff(tile, prepend=~tile[:1])), []
        for start, stop in zip(cuts, [*cuts[1:], len(tile)]):
            middle = start + int(np.searchsorted(asks[start:stop], True))
            if middle in (start, stop):
                continue
            there = [np.frombuffer(blob[i].as_buffer(), np.uint64) for i in range(start, middle)]
            sizes = np.array([len(x) for x in there])
            shingle = np.concatenate(there)
            order = np.argsort(shingle, kind="stable")
            shingle, holder = shingle[order], np.repeat(np.arange(len(there)), sizes)[order]
            first = np.flatnonzero(np.diff(shingle, prepend=~shingle[:1]) != 0)
            known, holders = shingle[first], np.diff(np.append(first, len(shingle)))
            for i in range(middle, stop):
                own = np.frombuffer(blob[i].as_buffer(), np.uint64)
                spot = np.minimum(np.searchsorted(known, own), len(known) - 1)
                spot = spot[known[spot] == own]
                common = np.bincount(holder[spread(first[spot], holders[spot])], minlength=len(there))
                linked = start + np.flatnonzero((common * 100 >= (len(own) + sizes - common) * percent) & (label[start:middle] != label[i]))
                out += [(node[i], node[k]) for k in linked[np.unique(label[linked], return_index=True)[1]]]
        a, b = np.array(out, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    asked, held = (rows.join(sets.select("node", "n"), "node") for rows in (asked, held.join(asked.select("group").distinct(), "group", "left_semi")))
    parts = F.ceil(F.sum("n") / task_shingles).cast("int")
    cut = asked.groupBy("group").agg(parts.alias("left")).join(held.groupBy("group").agg(parts.alias("right")), "group")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        met = F.transform(F.sequence(F.lit(0), F.col(other) - 1), lambda q: F.xxhash64("group", *(("part", q) if own == "left" else (q, "part"))))
        return (rows.join(cut, "group").withColumn("part", F.pmod(F.xxhash64("node"), F.col(own)).cast("int"))
                .select("node", "label", "n", F.lit(own == "left").alias("asks"), F.explode(met).alias("tile")))

    rows = dealt(asked, "left", "right").union(dealt(held, "right", "left"))
    tasks = max(1, -(-(rows.agg(F.sum("n")).first()[0] or 0) // task_shingles))
    return (rows.drop("n").join(sets.select("node", "shingles"), "node").withColumn("task", F.pmod(F.xxhash64("tile"), F.lit(tasks)))
            .groupBy("task").applyInArrow(compare, "a long, b long"))


class Chosen:
    """Tells which sets were chosen, by name: all that were, and a few others.

    The table sent to all tasks has one bit for each of 16 cells a set, but
    never more than 2**most_log2 bits, whatever the input's size.
    """

    def __init__(self, nodes: DataFrame, most_log2: int = 27):
        log2 = min(most_log2, max(10, (16 * nodes.count()).bit_length()))
        self.shift = 62 - log2
        cells = nodes.select(F.shiftright("node", self.shift).alias("cell"))
        found = cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")).toArrow()
        self.words = np.zeros(1 << log2 - 6, np.int64)
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy()

    def __call__(self, node: np.ndarray) -> np.ndarray:
        cell = node >> self.shift
        return (self.words[cell >> 6] >> (cell & 63) & 1).astype(bool)


def link(sketches: DataFrame, members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], likeness: Likeness, percent: int, run_dir: str) -> DataFrame:
    """The component (``label``, its smallest node) of every set that links with another one.

    ``members`` has the distinct rows ``key`` and ``node``, ``sketches`` one row
    for each node with its ``sketch`` (array<long>).  Sets that share a key link
    when their Jaccard similarity is at least ``percent`` / 100.  ``sets_of``
    gets the table of those ``node``s whose sketches allow a link, and returns
    at least these, once each, with their size ``n`` and ``shingles`` (sorted
    64-bit hashes).  All tables are written below ``run_dir``.
    """
    spark = sketches.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    members = members.select("key", "node", F.col("node").alias("label"))
    asked = written(_screen(members, sketches, likeness, percent, nearest=True), "nearest")
    likely = asked.select(F.col("a").alias("node"))
    sets = written(sets_of(likely), "sets")
    pairs = asked.select(F.col("b").alias("group"), F.col("a").alias("node"), F.col("a").alias("label"))
    partners = asked.select(F.col("b").alias("group"), F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    first = written(_confirm(pairs, partners, sets, percent), "first-links")
    labels = components(first, f"{run_dir}/first-components")

    named = written(likely.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label")), "named")
    likely_links = written(_screen(members.drop("label").join(named, "node"), sketches, likeness, percent, nearest=False), "likely-links")
    families = components(likely_links, f"{run_dir}/families")
    families = families.select(F.col("node").alias("label"), F.col("label").alias("group"))
    sizes = named.join(families, "label").groupBy("group", "label").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("size", "label"))["label"].alias("largest"))
    held = written(named.join(families, "label").join(largest, "group"), "open")
    more = written(_confirm(held.where("label <> largest").drop("largest"), held.drop("largest"), sets, percent), "more-links")
    return components(first.union(more), f"{run_dir}/components")
