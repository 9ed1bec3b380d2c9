"""The entity-by-day panel and the training set derived from it.

Rows of the panel are the days with a weather reading; the day's case count
and the municipality indicators are left-joined onto them.  The training set
adds the next day's count as label, the counts 2, 4 and 7 rows back, and
calendar features, all from one window partitioned by entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.calendar import calendar_columns
from epipanel.operators.columns import drop_incomplete, fill_missing_counts
from epipanel.operators.joins import bounded_broadcast
from epipanel.operators.windows import lag_columns, lead_columns
from epipanel.plans.attributes import INDICATORS, MAX_ATTRIBUTE_ROWS
from epipanel.plans.weather import MEAN_COLUMNS

PANEL_COLUMNS = ["entity", "obs_date", "cases", *MEAN_COLUMNS, *INDICATORS]
LAGS = (2, 4, 7)
CALENDAR = ["mes", "dia_da_semana", "sin_mes", "cos_mes"]
FEATURES = [*MEAN_COLUMNS, *INDICATORS, *[f"lag_{k}" for k in LAGS], *CALENDAR]
TRAINING_COLUMNS = ["entity", "obs_date", *FEATURES, "label"]


def join_panel(smoothed: DataFrame, counts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Smoothed weather rows, left-joined to daily counts and to attributes by entity.

    ``counts`` must have one row per (entity, obs_date) and ``attributes`` one
    row per entity.  The attribute table is broadcast when its row count is
    within bound; the counts join shuffles on (entity, obs_date), or becomes
    a broadcast under adaptive execution when the counts turn out small.
    """
    joined = (smoothed.join(counts, ["entity", "obs_date"], "left")
                      .join(bounded_broadcast(attributes, MAX_ATTRIBUTE_ROWS), "entity", "left"))
    return joined.select(
        "entity", "obs_date",
        fill_missing_counts("cases"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MEAN_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in INDICATORS],
    )


def _feature_rows(panel: DataFrame, days_ahead: int = 1) -> DataFrame:
    """Features of every panel row, and the count ``days_ahead`` rows later as label; null where there is no such row."""
    return panel.select(
        "entity", "obs_date", *MEAN_COLUMNS, *INDICATORS,
        *lag_columns("cases", ["entity"], ["obs_date"], LAGS),
        *calendar_columns("obs_date"),
        lead_columns("cases", ["entity"], ["obs_date"], days_ahead)[-1].cast("double").alias("label"),
    )


def training_set(panel: DataFrame, days_ahead: int = 1) -> DataFrame:
    """Label, lags and calendar features per entity; rows with any null dropped."""
    return drop_incomplete(_feature_rows(panel, days_ahead)).select(*TRAINING_COLUMNS)


def latest_features(panel: DataFrame) -> DataFrame:
    """Features of each entity's last panel row, where the entity has rows enough for all lags."""
    return drop_incomplete(_feature_rows(panel).where("label is null").drop("label"))


def shape(df: DataFrame) -> DataFrame:
    """Row and column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def unmatched_cases(valid: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Per entity: valid cases, cases on days without a reading, and whether it has readings.

    Cases are counted per (entity, day) first, so the join sees one row per
    key instead of one per line.
    """
    per_day = valid.groupBy("entity", "obs_date").agg(F.count(F.lit(1)).alias("n"))
    days = weather_days.select("entity", "obs_date").distinct().withColumn("__has_day", F.lit(1))
    ents = weather_days.select("entity").distinct().withColumn("__has_weather", F.lit(True))
    j = per_day.join(days, ["entity", "obs_date"], "left")
    g = j.groupBy("entity").agg(F.sum("n").alias("cases_total"),
                                F.sum(F.when(F.col("__has_day").isNull(), F.col("n")).otherwise(0)).alias("cases_unmatched"))
    return g.join(ents, "entity", "left").select(
        "entity", F.col("cases_total").cast("bigint"), F.col("cases_unmatched").cast("bigint"),
        F.coalesce(F.col("__has_weather"), F.lit(False)).alias("has_weather"))


def case_weather_correlation(panel: DataFrame) -> DataFrame:
    """Pearson correlation of cases and the 7-row mean temperature per entity.

    Null when an entity has fewer than two rows or either column is constant.
    """
    x = F.col("cases").cast("double")
    y = F.col("temp_mean_c_ma7")
    g = panel.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
    )
    ok = (F.col("n_rows") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    corr = F.col("cxy") / (F.sqrt("vx") * F.sqrt("vy"))
    return g.select("entity", "n_rows", F.when(ok, corr).alias("corr"))


def entities_without_attributes(weather_days: DataFrame, attributes: DataFrame) -> DataFrame:
    d = weather_days.groupBy("entity").agg(F.count_distinct("obs_date").alias("n_days"))
    return d.join(attributes.select("entity").distinct(), "entity", "left_anti")
