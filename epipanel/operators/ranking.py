"""Exact 1-based rank within groups that stays correct and parallel when one group is huge.

``Window.partitionBy(group)`` sorts each group in one task, so a group
holding a third of all rows would run on one core.  Here the rows are
range-partitioned and sorted on (group, order) instead, which splits a hot
group over several partitions.  Each row's global position is its
partition's offset (from a one-row-per-partition count table) plus its index
inside the partition.  A group's first position is found without gathering
the group: within a partition a small window over (partition, group) gives
the local start, and a group that began in an earlier partition takes the
start carried forward on the one-row-per-partition summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.operators.joins import bounded_broadcast


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
                checkpoint_path: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based rank of each row within ``group`` by ``order`` (a total order).

    The sorted rows are written to ``checkpoint_path`` once, so the counting
    pass and the ranking pass see the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Group keys are packed into one struct so group equality is null-safe.
    gkey = F.struct(*[F.col(g) for g in group])
    sorted_df = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                   .select("*", F.spark_partition_id().alias("__pid"),
                           F.monotonically_increasing_id().alias("__mid")))
    sorted_df.write.mode("overwrite").parquet(checkpoint_path)
    rows = spark.read.parquet(checkpoint_path).select(
        "*", (F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)).alias("__idx"), gkey.alias("__g"))
    # Index, inside its partition, of the first row of each row's group there.
    rows = rows.withColumn("__lstart", F.min("__idx").over(Window.partitionBy("__pid", *group)))
    summary = rows.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by("__g", "__idx").alias("__first_g"),
        F.max_by("__g", "__idx").alias("__last_g"),
        F.max_by("__lstart", "__idx").alias("__last_lstart"))
    w = Window.orderBy("__pid")
    summary = summary.select(
        "*", F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lag("__last_g").over(w).alias("__prev_last"))
    # A partition continues a group when it opens with the group its predecessor closed with.
    cont = F.col("__prev_last").isNotNull() & F.col("__prev_last").eqNullSafe(F.col("__first_g"))
    spans = F.col("__first_g").eqNullSafe(F.col("__last_g"))
    summary = summary.select("*", cont.alias("__cont"),
                             (F.col("__offset") + F.col("__last_lstart")).alias("__src"),
                             F.when(cont & spans, 0).otherwise(1).alias("__break"))
    summary = summary.withColumn("__run", F.sum("__break").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn("__run_src", F.first("__src").over(
        Window.partitionBy("__run").orderBy("__pid").rowsBetween(Window.unboundedPreceding, 0)))
    # The start of the group a partition continues: where that chain of partitions began it.
    summary = summary.withColumn("__carry", F.lag("__run_src").over(w))
    j = rows.join(bounded_broadcast(summary.select("__pid", "__offset", "__first_g", "__cont", "__carry"), 1_000_000),
                  "__pid")
    pos = F.col("__offset") + F.col("__idx")
    local_start = F.col("__offset") + F.col("__lstart")
    start = F.when(F.col("__cont") & F.col("__g").eqNullSafe(F.col("__first_g")), F.col("__carry")).otherwise(local_start)
    ranked = j.withColumn(out, (pos - start + 1))
    return ranked.drop("__pid", "__mid", "__idx", "__g", "__lstart", "__offset", "__first_g", "__cont", "__carry")
