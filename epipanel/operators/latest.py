"""Latest version per key with a total precedence, as a mergeable aggregate.

The winner per key is ``max(struct(precedence..., payload...))``.  A max is
associative and commutative, so Spark combines it map-side before the
shuffle (one row per key per partition crosses the network, even for a hot
key), and applying batches as upserts in any order or split gives the same
table as one pass over all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``precedence`` order, then in all other columns.

    Nulls sort lowest in a struct comparison, so a null precedence value loses.
    Ties on every column are identical rows, which collapse to one.
    """
    rest = [c for c in df.columns if c != key and c not in precedence]
    packed = F.struct(*[F.col(c).alias(f"p{i}") for i, c in enumerate(precedence)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(key, *[F.col(f"__best.p{i}").alias(c) for i, c in enumerate(precedence)],
                       *[F.col(f"__best.{c}") for c in rest]).select(*df.columns)
