"""Calendar expressions: month, weekday, cyclical month encoding, week and month starts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from epipanel.functions.parsing import col_


def month(c: Column | str) -> Column:
    return F.month(col_(c))


def weekday(c: Column | str) -> Column:
    """Monday 0 to Sunday 6 (``dayofweek`` would give Sunday 1)."""
    return F.weekday(col_(c))


def cyclical(c: Column | str, period: int = 12) -> tuple[Column, Column]:
    """sin and cos of 2*pi*value/period."""
    angle = F.lit(2 * math.pi) * col_(c) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date."""
    c = col_(c)
    return F.date_sub(c, F.weekday(c))


def month_start(c: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(col_(c), "month")


def calendar_columns(date_col: str = "obs_date") -> list[Column]:
    """mes, dia_da_semana, sin_mes and cos_mes of one date column."""
    mes = month(date_col)
    sin_mes, cos_mes = cyclical(mes, 12)
    return [
        mes.alias("mes"),
        weekday(date_col).alias("dia_da_semana"),
        sin_mes.alias("sin_mes"),
        cos_mes.alias("cos_mes"),
    ]
