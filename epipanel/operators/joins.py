"""Joins whose broadcast side is checked against a row bound first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count runs on the small side only.  Above the bound the frame is
    returned as is and Spark falls back to a shuffled join (or an adaptive
    broadcast if the runtime size allows it).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
