"""The stacked panel, for parity checks against single-machine outputs that stack files first.

In the stacked layout each weather file is smoothed on its own (windows
restart per file), the files are stacked in listing order, the whole stacked
table is back-filled and then forward-filled (so gaps are filled across
municipalities), the per-file notification counts are joined without merging
a key across files (a key found in two files duplicates its row), and lags
and the next-day label are taken over the whole stacked table in that order.

Here listing order is file-name order and rows keep their line order.  The
global order never passes through one task, even when one file holds a
large share of all lines: global positions come from the skew-safe ranking,
windows run over fixed-size blocks of positions (each block also gets the
last rows of the block before it, so a trailing window never misses a row),
fills that cross blocks take the carried value from a one-row-per-block
summary, and lags and the label are equi-joins on position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.calendar import calendar_columns
from epipanel.operators.joins import bounded_broadcast
from epipanel.operators.ranking import rank_within
from epipanel.plans.attributes import INDICATORS, MAX_ATTRIBUTE_ROWS
from epipanel.plans.panel import LAGS
from epipanel.plans.weather import MEAN_COLUMNS, MEAN_WINDOWS
from epipanel.sources.tables import MEASURES

# Rows per block of the stacked order; a block is the unit one window task sorts.
BLOCK_ROWS = 4096


def _block(pos: str = "row_pos", size: int = BLOCK_ROWS):
    return F.floor((F.col(pos) - 1) / size).cast("bigint")


def per_file_means(stacked: DataFrame, size: int = BLOCK_ROWS) -> DataFrame:
    """Trailing means per file in stacked order, windows restarting at each file.

    Files are contiguous in the stacked order, so the n rows before a row in
    its file are among the n positions before it: each block is joined by
    copies of the last max(n) rows of the block before it.
    """
    reach = max(MEAN_WINDOWS)
    own = stacked.withColumn("__block", _block(size=size)).withColumn("__halo", F.lit(False))
    halo = (own.where((F.col("row_pos") - 1) % size >= size - reach)
               .withColumn("__block", F.col("__block") + 1).withColumn("__halo", F.lit(True)))
    w = Window.partitionBy("__block", "file_name").orderBy("row_pos")
    means = [F.avg(m).over(w.rowsBetween(-n, -1)).alias(f"{m}_ma{n}") for m in MEASURES for n in MEAN_WINDOWS]
    out = own.unionByName(halo).select("row_pos", "file_name", "line_no", "entity", "obs_date", "__halo", *means)
    return out.where(~F.col("__halo")).drop("__halo")


def fill_stacked(df: DataFrame, cols: list[str], size: int = BLOCK_ROWS) -> DataFrame:
    """Back-fill, then forward-fill, ``cols`` over the whole stacked order."""
    b = df.withColumn("__block", _block(size=size))
    summary = b.groupBy("__block").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("row_pos"))).alias(f"{c}__first") for c in cols],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("row_pos"))).alias(f"{c}__last") for c in cols])
    later = Window.orderBy(F.col("__block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("__block",
                           *[F.last(f"{c}__first", True).over(later).alias(f"{c}__next") for c in cols],
                           *[F.last(f"{c}__last", True).over(earlier).alias(f"{c}__prev") for c in cols])
    back = Window.partitionBy("__block").orderBy(F.col("row_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy("__block").orderBy("row_pos").rowsBetween(Window.unboundedPreceding, 0)
    j = b.join(carry, "__block")
    others = [c for c in df.columns if c not in cols]
    filled = [F.coalesce(F.last(c, True).over(back), F.col(f"{c}__next"),
                         F.last(c, True).over(fwd), F.col(f"{c}__prev")).alias(c) for c in cols]
    return j.select(*others, *filled)


def stacked_panel(typed_lines: DataFrame, counts_by_file: DataFrame, attributes: DataFrame,
                  workdir: str) -> DataFrame:
    """Position-ordered rows of the stacked training table, complete rows only."""
    whole = typed_lines.withColumn("__all", F.lit(0))
    stacked = rank_within(whole, ["__all"], [F.col("file_name").asc(), F.col("line_no").asc()], "row_pos",
                          f"{workdir}/stacked_order").drop("__all")
    smooth = fill_stacked(per_file_means(stacked), MEAN_COLUMNS)
    joined = smooth.join(counts_by_file.withColumnRenamed("source_file", "count_file"),
                         ["entity", "obs_date"], "left")
    joined = joined.withColumn("count_file", F.coalesce("count_file", F.lit(""))).withColumn("__all", F.lit(0))
    joined = rank_within(joined, ["__all"], [F.col("row_pos").asc(), F.col("count_file").asc()], "position",
                         f"{workdir}/joined_order").drop("__all")
    joined = joined.join(bounded_broadcast(attributes, MAX_ATTRIBUTE_ROWS), "entity", "left")
    base = joined.select(
        F.col("position").cast("bigint").alias("position"), "entity", "obs_date",
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MEAN_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in INDICATORS])
    shifted = base.select("position", "cases")
    out = base
    for k in LAGS:
        out = out.join(shifted.select((F.col("position") + k).alias("position"), F.col("cases").alias(f"lag_{k}")),
                       "position", "left")
    out = out.join(shifted.select((F.col("position") - 1).alias("position"),
                                  F.col("cases").cast("double").alias("label")), "position", "left")
    out = out.select("position", "entity", "obs_date", *MEAN_COLUMNS, *INDICATORS,
                     *[f"lag_{k}" for k in LAGS], *calendar_columns("obs_date"), "label")
    return out.na.drop("any")
