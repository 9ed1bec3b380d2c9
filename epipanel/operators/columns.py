"""Column-level operators of the panel build: renames, drops, constant keys, row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any of ``cols`` (all columns by default)."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def fill_missing_counts(col: str):
    """A day without notifications counts 0."""
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)
