"""Mixing overlapping sources to target weights by a minimum-cost flow."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.expressions import words
from epipanel.operators.joins import bounded_broadcast
from epipanel.session import new_run_dir


def fair_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, and what is over goes to the others."""
    targets, open_, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}, float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
            open_.remove(i)
    return targets


def route(supply: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """Words to take from each membership pattern so that sources meet their quotas at the least cost.

    ``supply`` gives the words of the documents that belong to exactly the
    sources in a pattern.  The first copy of a document is free, and each
    further one costs more than the one before, up to ``repeats`` copies.  The
    flow grows along shortest augmenting paths.
    """
    edges: list[list] = []  # [to, capacity, cost]; edge k ^ 1 is the reverse of edge k
    out = defaultdict(list)

    def link(a, b, capacity: int, cost: int) -> None:
        for u, v, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[u].append(len(edges))
            edges.append([v, c, w])

    for pattern, size in supply.items():
        for copy in range(repeats):
            link("from", ("pattern", pattern), size, copy * copy)
        for source in pattern:
            link(("pattern", pattern), ("source", source), size * repeats, 0)
    for source, quota in quotas.items():
        link(("source", source), "to", quota, 0)
    potential: dict = defaultdict(int)
    while True:
        best, via, queue, order = {"from": 0}, {}, [(0, 0, "from")], 0
        while queue:
            d, _, u = heapq.heappop(queue)
            if d > best[u]:
                continue
            for k in out[u]:
                v, capacity, cost = edges[k]
                if capacity and (n := d + cost + potential[u] - potential[v]) < best.get(v, math.inf):
                    best[v], via[v], order = n, k, order + 1
                    heapq.heappush(queue, (n, order, v))
        if "to" not in best:
            break
        top = max(best.values())
        for v in {x for x in out}:
            potential[v] += best.get(v, top)
        path, v = [], "to"
        while v != "from":
            path.append(via[v])
            v = edges[via[v] ^ 1][0]
        flow = min(edges[k][1] for k in path)
        for k in path:
            edges[k][1] -= flow
            edges[k ^ 1][1] += flow
    return {p: sum(edges[k ^ 1][1] for k in out["from"] if edges[k][0] == ("pattern", p)) for p in supply}


def mix_sources(docs: DataFrame, sources: str, size: str, id_col: str, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2, seed: int = 0, most_patterns: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Choose how often to take each document so that every source nears its target.

    ``sources`` is an array of the sources a document belongs to and ``size``
    its number of words.  Sources in code-point order, null last, take the
    ``weights`` in turn and share ``share`` times all words; no target exceeds
    ``repeats`` times its source.  Returns the input with ``copies`` (0 to
    ``repeats``) added, and a table of sources with their words and targets.  The
    input is read several times, so pass a written table.  Within a pattern, documents come in the order of a seeded
    hash, so that reruns agree; rows equal in id and size count as one place in
    that order.  A document without sources or words is not taken.  The driver
    sees one row per membership pattern and refuses more than ``most_patterns``.
    """
    row = docs.select(F.struct("*").alias("row"), F.array_sort(F.array_distinct(sources)).alias("pattern"), F.col(size).alias("size"),
                      F.xxhash64(F.lit(seed), F.col(id_col), F.col(size)).alias("draw"))
    row = row.withColumn("slot", F.shiftrightunsigned("draw", 52))
    slots = row.groupBy("pattern", "slot").agg(F.sum("size").alias("words"))
    table = slots.groupBy("pattern").agg(F.sum("words").alias("words")).limit(most_patterns + 1).collect()
    if len(table) > most_patterns:
        raise ValueError(f"more than {most_patterns} combinations of sources")
    supply = {tuple(r.pattern): int(r.words) for r in table if r.pattern and r.words}
    names = sorted({s for p in supply for s in p}, key=lambda s: (s is None, s or ""))
    of_source = [sum(n for p, n in supply.items() if s in p) for s in names]
    targets = fair_targets(of_source, [weights[i % len(weights)] for i in range(len(names))], share * sum(supply.values()), repeats)
    taken = route(supply, {s: round(t) for s, t in zip(names, targets)}, repeats)

    spark = docs.sparkSession
    kind = dict(row.dtypes)["pattern"]
    plan = spark.createDataFrame([(list(p), n // supply[p], n % supply[p]) for p, n in taken.items()], f"pattern {kind}, whole long, more long")
    # The slot in which the words of the last, partial copy run out, then the place within it.
    running = Window.partitionBy("pattern").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    start = slots.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    cut = (start.join(F.broadcast(plan), "pattern").where("before < more and before + words >= more")
           .select("pattern", F.col("slot").alias("cut"), (F.col("more") - F.col("before")).alias("rest")))
    inside = (row.join(F.broadcast(cut), "pattern").where("slot = cut").groupBy("pattern", "draw", "rest").agg(F.sum("size").alias("words"))
              .withColumn("upto", F.sum("words").over(Window.partitionBy("pattern").orderBy("draw")))
              .where("upto - words / 2 <= rest").groupBy("pattern").agg(F.max("draw").alias("last")))
    plan = plan.join(cut.select("pattern", "cut"), "pattern", "left").join(inside, "pattern", "left").withColumnRenamed("pattern", "p")
    once_more = (F.col("slot") < F.col("cut")) | ((F.col("slot") == F.col("cut")) & (F.col("draw") <= F.col("last")))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("long"))
    rest = [c for c in docs.columns if c != "copies"]
    told = spark.createDataFrame([(s, int(n), float(t)) for s, n, t in zip(names, of_source, targets)], "name string, words long, target double")
    mixed = row.join(bounded_broadcast(plan, most_patterns), F.col("pattern") == F.col("p"), "left").select(
        *[F.col("row")[c].alias(c) for c in rest], F.coalesce(copies, F.lit(0)).cast("int").alias("copies"))
    return mixed, told


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2 and 1 in turn and share 1.5 times all words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", F.array("source").alias("sources"), F.size(words(F.col("text"))).cast("long").alias("size"))
    sizes = f"{new_run_dir(spark, 'mixed_documents')}/sizes"
    docs.write.parquet(sizes)
    docs = spark.read.parquet(sizes)
    mixed, sources = mix_sources(docs, "sources", "size", "doc_id")
    return mixed.join(F.broadcast(sources), F.col("sources")[0].eqNullSafe(F.col("name")), "left").select(
        "doc_id", "size", F.coalesce("words", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"))
