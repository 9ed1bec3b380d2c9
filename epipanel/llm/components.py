"""Connected components of a link table: contraction inside tasks, then star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b) but the smallest of its component, and that smallest node."""
    names, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[:len(a)], place[len(a):]
    root = np.arange(len(names))
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        apart = low != high
        x, y = x[apart], y[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]
    hung = root != np.arange(len(names))
    return names[hung], names[root[hung]]


def components(links: DataFrame, run_dir: str, links_a_task: int = 2_000_000) -> DataFrame:
    """The smallest ``node`` (as ``label``) that each linked node reaches.

    ``links`` has the long columns ``a`` and ``b``.  Each round first reduces
    every ``links_a_task`` links to a forest inside a task.  Where that leaves
    more than one forest, it then hangs every node and its larger neighbours on
    the smallest neighbour, and does the same for the smaller ones; a number of
    rounds that grows with the logarithm of the largest component suffices.
    All rounds are written below ``run_dir``, and only a count and a checksum
    reach the driver.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= links_a_task:
                yield reduced(held)
                held, rows = [], 0
        if held:
            yield reduced(held)

    def reduced(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        node, label = forest(table["a"].to_numpy(), table["b"].to_numpy())
        return pa.record_batch({"a": pa.array(node, pa.int64()), "b": pa.array(label, pa.int64())})

    spark, known = links.sparkSession, None
    edges = links.where("a <> b").select("a", "b")
    for step in count():
        tasks = edges.count() // links_a_task + 1
        edges = edges.coalesce(tasks).mapInArrow(contract, "a long, b long")
        if tasks > 1:
            both = edges.union(edges.select("b", "a"))
            least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
            large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
            small = large.groupBy("a").agg(F.min("b").alias("m"))
            moved = large.join(small, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            edges = small.select("a", F.col("m").alias("b")).union(moved).where("a <> b").distinct()
        edges.write.parquet(f"{run_dir}/round-{step}")
        edges = spark.read.parquet(f"{run_dir}/round-{step}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) if tasks > 1 else None
        if now == known:
            break
        known = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
