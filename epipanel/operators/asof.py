"""As-of joins by calendar day: each row gets what was known on the days before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_earlier(rows: DataFrame, readings: DataFrame, keys: Sequence[str], day: str, measures: Sequence[str], days: int = 7) -> DataFrame:
    """``rows`` with the latest reading before their ``day`` and the means over the ``days`` calendar days before it.

    ``readings`` has at most one row per key and day.  A reading of the same day
    doesn't count.  Adds ``reading_date``, ``age_days``, and ``<m>_last`` and
    ``<m>_<days>d`` for every measure, all null where a key has no earlier
    reading.  Both tables go into one window per key, so there is one shuffle and
    no join of days with all earlier days.
    """
    number = F.unix_date(day).alias("__day")
    taken = readings.select(*keys, number, F.struct(day, *measures).alias("__reading"), *[F.col(m).alias(f"__{m}") for m in measures])
    both = rows.select(*keys, number, F.struct("*").alias("__row")).unionByName(taken, allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy("__day")
    latest = F.last("__reading", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, -1))
    recent = order.rangeBetween(-days, -1)
    known = both.select("__row", latest.alias("__latest"), *[F.avg(f"__{m}").over(recent).alias(f"{m}_{days}d") for m in measures])
    return known.where("__row is not null").select(
        "__row.*", F.col("__latest")[day].alias("reading_date"), F.datediff(f"__row.{day}", F.col("__latest")[day]).alias("age_days"),
        *[F.col("__latest")[m].alias(f"{m}_last") for m in measures], *[f"{m}_{days}d" for m in measures])
