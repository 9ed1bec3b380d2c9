"""Exact ordered positions and unshuffled holdout splits without a global window.

A global ``row_number`` over all rows would pull every row through one task.
Instead the rows are counted per value of the leading order column (a
table as small as the number of entities or days), those counts are turned
into starting offsets, and each row's position is its group's offset plus
its ``row_number`` inside the group.  Only the small count table passes
through a single partition; the rows themselves stay partitioned by group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.operators.joins import bounded_broadcast


def ordered_positions(df: DataFrame, lead: str, tie: str | list[str], out: str = "position",
                      max_groups: int = 1_000_000) -> DataFrame:
    """Add the 1-based position of each row in (lead, *tie) order.

    ``(lead, *tie)`` must be unique.  ``max_groups`` bounds the per-group
    count table that is broadcast back to the rows.
    """
    ties = [tie] if isinstance(tie, str) else list(tie)
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(lead).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(lead, F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(lead).orderBy(*ties)
    ranked = df.withColumn("__rn", F.row_number().over(within))
    joined = ranked.join(bounded_broadcast(offsets, max_groups), lead)
    return joined.withColumn(out, (F.col("__offset") + F.col("__rn")).cast("bigint")).drop("__offset", "__rn")


def test_size(n: int, fraction: float = 0.2) -> int:
    """Rows in the test part: ceil(fraction * n), computed without float drift."""
    return math.ceil(round(fraction * n, 9))


def holdout_split(df: DataFrame, lead: str, tie: str, fraction: float = 0.2,
                  out: str = "split") -> DataFrame:
    """Label the last ceil(fraction * n) rows in (lead, tie) order as 'test', the rest 'train'."""
    n = df.count()
    cut = n - test_size(n, fraction)
    positioned = ordered_positions(df, lead, tie)
    return positioned.withColumn(out, F.when(F.col("position") > F.lit(cut), "test").otherwise("train"))


def first_test_key(df: DataFrame, lead: str, tie: str, fraction: float = 0.2) -> tuple | None:
    """The (lead, tie) key at which the last ceil(fraction * n) rows begin, or None without rows.

    Only row counts per ``lead`` value and the rows of one such value are ordered.
    """
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("n"))
    running = counts.select(lead, "n", F.sum("n").over(Window.orderBy(lead)).alias("upto"))
    n = df.count()
    place = n - test_size(n, fraction) + 1
    group = running.where(F.col("upto") >= place).orderBy("upto").first()
    if group is None:
        return None
    inside = df.where(F.col(lead) == F.lit(group[lead])).select(tie, F.row_number().over(Window.orderBy(tie)).alias("k"))
    return group[lead], inside.where(F.col("k") == place - group["upto"] + group["n"]).first()[tie]


def label_holdout(df: DataFrame, lead: str, tie: str, fraction: float = 0.2, out: str = "split") -> DataFrame:
    """The labels of ``holdout_split`` by comparing keys: rows are neither joined nor shuffled.

    ``df`` is read several times, so pass a written table.
    """
    key = first_test_key(df, lead, tie, fraction)
    test = F.lit(False) if key is None else (F.col(lead) > F.lit(key[0])) | ((F.col(lead) == F.lit(key[0])) & (F.col(tie) >= F.lit(key[1])))
    return df.withColumn(out, F.when(test, "test").otherwise("train"))


def group_holdout_split(df: DataFrame, group: str, fraction: float = 0.2, out: str = "split",
                        max_groups: int = 1_000_000) -> DataFrame:
    """Hold out whole groups: of the g distinct groups, the last ceil(fraction * g) in
    (xxhash64(group), group) order are 'test', and every row takes its group's label
    (a null group is one group too).

    The hash order spreads the held-out groups over the key space instead of taking
    the alphabetically last ones, and it is the same in every run.  Only the table
    of distinct groups is ranked; it is broadcast back behind the ``max_groups`` bound.
    """
    groups = df.select(group).distinct().withColumn("__h", F.xxhash64(group))
    labels = (holdout_split(groups, "__h", group, fraction, out)
              .select(F.col(group).alias("__g"), out))
    joined = df.join(bounded_broadcast(labels, max_groups), df[group].eqNullSafe(F.col("__g")))
    return joined.drop("__g")
