"""Per-entity window operators: trailing means, lags, leads and gap fills.

Every window is partitioned by the entity key, so one exchange on the key
serves all of them and no window ever runs over a single partition.  Frames
count rows, not calendar days.  All expressions of one window spec go into
one ``select`` so Spark evaluates them in a single Window node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entity_window(keys: Sequence[str], order: Sequence[str], descending: bool = False):
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return Window.partitionBy(*keys).orderBy(*cols)


def trailing_mean_columns(cols: Sequence[str], keys: Sequence[str], order: Sequence[str],
                          windows: Sequence[int] = (7, 10),
                          suffix: str = "_ma{n}") -> list[Column]:
    """Mean of the non-null values in the n rows before each row (current row excluded).

    The first row of each entity has no earlier row and gives null.
    """
    w = entity_window(keys, order)
    out = []
    for c in cols:
        for n in windows:
            out.append(F.avg(c).over(w.rowsBetween(-n, -1)).alias(c + suffix.format(n=n)))
    return out


def lag_columns(col: str, keys: Sequence[str], order: Sequence[str],
                lags: Sequence[int] = (2, 4, 7), name: str = "lag_{k}") -> list[Column]:
    w = entity_window(keys, order)
    return [F.lag(col, k).over(w).alias(name.format(k=k)) for k in lags]


def lead_columns(col: str, keys: Sequence[str], order: Sequence[str],
                 horizon: int = 1, name: str = "{c}_lead_{i}") -> list[Column]:
    w = entity_window(keys, order)
    return [F.lead(col, i).over(w).alias(name.format(c=col, i=i)) for i in range(1, horizon + 1)]


def fill_gaps(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Backward fill, then forward fill, within each entity.

    A null takes the nearest later non-null value; a null with none later
    takes the nearest earlier one.  Both are running frames (the backward one
    over descending order), which stay linear in the series length, unlike an
    unbounded-following frame.  After the backward pass only trailing nulls
    remain, so the forward pass over the raw column gives the same value as a
    forward pass over the back-filled one.
    """
    back = entity_window(keys, order, descending=True).rowsBetween(Window.unboundedPreceding, 0)
    fwd = entity_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in df.columns if c not in cols]
    with_back = df.select(*others, *cols, *[F.last(c, True).over(back).alias(f"__b_{c}") for c in cols])
    filled = [F.coalesce(F.col(f"__b_{c}"), F.last(c, True).over(fwd)).alias(c) for c in cols]
    return with_back.select(*others, *filled)
