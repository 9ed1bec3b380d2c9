"""Forecasts of every municipality from its latest panel day."""

import datetime as dt

from pyspark.sql import functions as F
from epipanel.plans.panel import PANEL_COLUMNS, latest_features, training_set


def small_panel(spark):
    days = [(e, dt.date(2024, 1, d), d * d) for e, n in (("a", 9), ("b", 7)) for d in range(1, n + 1)]
    table = spark.createDataFrame(days, "entity string, obs_date date, cases long")
    return table.select("*", *[F.lit(0.5).alias(c) for c in PANEL_COLUMNS[3:]])


def test_latest_features_need_eight_rows(spark):
    row, = latest_features(small_panel(spark)).collect()
    assert (row.entity, row.obs_date, row.lag_2, row.lag_4, row.lag_7) == ("a", dt.date(2024, 1, 9), 49, 25, 4)


def test_label_days_ahead(spark):
    panel = small_panel(spark)
    assert [(r.obs_date.day, r.label) for r in training_set(panel, 1).collect()] == [(8, 81.0)]
    assert training_set(panel, 2).count() == 0
