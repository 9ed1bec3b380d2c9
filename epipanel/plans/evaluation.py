"""Holdout splits, standardization statistics, scaling and regression metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.operators.ranking import rank_within
from epipanel.operators.splits import group_holdout_split, holdout_split


def ordered_split(training: DataFrame, order: Sequence[str] = ("entity", "obs_date"),
                  fraction: float = 0.2) -> DataFrame:
    """entity, obs_date, position and split; the last ceil(fraction * n) rows in order are test."""
    lead, tie = order
    keys = training.select("entity", "obs_date")
    return holdout_split(keys, lead, tie, fraction).select("entity", "obs_date", "position", "split")


def entity_split(training: DataFrame, fraction: float = 0.2) -> DataFrame:
    """entity, obs_date and split; a fifth of the entities (rounded up) and all their rows are test."""
    keys = training.select("entity", "obs_date")
    return group_holdout_split(keys, "entity", fraction).select("entity", "obs_date", "split")


def scaler_statistics(train_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean, population deviation and scale (deviation, or 1 when it is 0) per feature."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = train_rows.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
        for i, f in enumerate(features)])).alias("s"))
    return long.select("s.feature", "s.mean", "s.std",
                       F.when(F.col("s.std") == 0, F.lit(1.0)).otherwise(F.col("s.std")).alias("scale"))


def scaled_columns(stats: dict[str, tuple[float, float]], features: Sequence[str]):
    """(x - mean) / scale for each feature, with the statistics inlined as literals.

    The statistics are one pair per feature, so they travel in the plan
    itself and the scaling stays inside generated code.
    """
    out = []
    for f in features:
        if f not in stats:
            raise KeyError(f"no scaler statistics for feature {f!r}")
        mean, scale = stats[f]
        out.append(((F.col(f).cast("double") - F.lit(mean)) / F.lit(scale)).alias(f))
    return out


def collect_stats(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Bring the per-feature statistics (one row per feature) to the driver."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in stats.select("feature", "mean", "scale").collect()}


def long_scaled(rows: DataFrame, stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per (row, feature) with the standardized value.

    The statistics table has one row per feature, so it is broadcast.
    """
    stacked = rows.select("entity", "obs_date", "split", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("raw")) for f in features])).alias("kv"))
    j = stacked.select("entity", "obs_date", "split", "kv.feature", "kv.raw").join(
        F.broadcast(stats.select("feature", "mean", "scale")), "feature")
    return j.select("entity", "obs_date", "feature", "split",
                    ((F.col("raw") - F.col("mean")) / F.col("scale")).alias("value"))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n_test, RMSE and R-squared in one aggregate.

    R-squared is 1 - SSE/SST; with constant labels (SST = 0) it is 1 for an
    exact fit and 0 otherwise.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    g = df.agg(F.count(F.lit(1)).alias("n_test"), F.sum((y - p) ** 2).alias("sse"),
               F.var_pop(y).alias("vy"))
    sst = F.col("vy") * F.col("n_test")
    r2 = (F.when(F.col("n_test") == 0, F.lit(None).cast("double"))
          .when(sst == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - F.col("sse") / sst))
    return g.select("n_test", F.sqrt(F.col("sse") / F.col("n_test")).alias("rmse"), r2.alias("r2"))


def baseline_predictions(test_rows: DataFrame, feature: str = "lag_2") -> DataFrame:
    """The naive forecast: tomorrow equals the given feature (the count two days back)."""
    return test_rows.select("entity", "obs_date", "label", F.col(feature).cast("double").alias("prediction"))


def with_intervals(forecasts: DataFrame, predictions: DataFrame, ranked_path: str, least_errors: int = 9) -> DataFrame:
    """Add a range around each forecast that held for nine in ten of the past ``predictions``.

    The margin is the k-th smallest absolute error of the forecast's entity, with k
    nine tenths of n + 1 rounded up, but at most n.  An entity with fewer than
    ``least_errors`` errors takes the margin of all errors together.  An entity's
    errors are one per day, so they fit in a row; those of all entities are ranked
    by a distributed sort, written to ``ranked_path``.
    """
    errors = predictions.select("entity", F.abs(F.col("label") - F.col("prediction")).alias("error"))
    own = (errors.groupBy("entity").agg(F.sort_array(F.collect_list("error")).alias("errors"), F.count(F.lit(1)).alias("n_errors"))
           .where(F.col("n_errors") >= least_errors))
    own = own.withColumn("margin", F.element_at("errors", _nine_tenths("n_errors").cast("int")))
    own = own.select("entity", "n_errors", "margin", (F.size(F.filter("errors", lambda e: e <= F.col("margin"))) / F.col("n_errors")).alias("coverage"))
    n = errors.count()
    ranked = rank_within(errors.select("error"), [], [F.col("error")], "place", ranked_path)
    margin = ranked.where(F.col("place") == _nine_tenths(F.lit(n))).first()
    margin = None if margin is None else margin["error"]
    covered = errors.where(F.col("error") <= F.lit(margin)).count()
    joined = forecasts.join(own, "entity", "left")
    alone = F.col("n_errors").isNotNull()
    of_all = {"margin": F.lit(margin).cast("double"), "n_errors": F.lit(n).cast("long"), "coverage": F.lit(covered / n if n else None).cast("double")}
    told = joined.select(*forecasts.columns, *[F.when(alone, F.col(c)).otherwise(value).alias(c) for c, value in of_all.items()])
    lower = F.col("prediction") - F.col("margin")
    return told.select(*forecasts.columns, F.when(lower < 0, 0.0).otherwise(lower).alias("lower"),
                       (F.col("prediction") + F.col("margin")).alias("upper"), "margin", "n_errors", "coverage")


def _nine_tenths(n):
    """How many of n sorted errors a range must hold: nine tenths of n + 1, rounded up, at most n."""
    n = F.col(n) if isinstance(n, str) else n
    return F.least(n, F.floor((F.lit(9) * (n + 1) + 9) / 10))
