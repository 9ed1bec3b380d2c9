"""Model laws: label range, importances, planted signal, bundle round trip and refusal."""

import math
import random

import pytest
from pyspark.sql import functions as F

from epipanel.plans import evaluation as ev
from epipanel.plans import model as md
from epipanel.plans.panel import FEATURES


@pytest.fixture(scope="module")
def planted(spark):
    """Random features where the label equals lag_2 exactly."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        vals = {f: rng.uniform(0, 10) for f in FEATURES}
        vals["lag_2"] = float(rng.randint(0, 40))
        rows.append((f"e{i % 5}", i, *[vals[f] for f in FEATURES], vals["lag_2"]))
    schema = "entity string, i int, " + ", ".join(f"{f} double" for f in FEATURES) + ", label double"
    df = spark.createDataFrame(rows, schema)
    train, test = df.where(F.col("i") < 480), df.where(F.col("i") >= 480)
    stats = ev.scaler_statistics(train, FEATURES)
    bundle = md.train(spark, train, FEATURES, stats, md.ForestParams(num_trees=30, max_depth=6))
    return train, test, bundle


def test_planted_feature_ranks_first(planted):
    _, _, bundle = planted
    rank = {r["feature"]: (r["importance"], r["rank"]) for r in bundle.ranking.collect()}
    assert rank["lag_2"][1] == 1
    assert math.isclose(sum(v for v, _ in rank.values()), 1.0, abs_tol=1e-9)
    assert sorted(r for _, r in rank.values()) == list(range(1, len(FEATURES) + 1))


def test_forest_beats_mean_and_stays_in_label_range(planted):
    train, test, bundle = planted
    preds = md.predict(bundle, test, ["label"])
    lo, hi = md.label_range(train)
    assert preds.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    m = ev.regression_metrics(preds).first()
    mean = train.agg(F.avg("label")).first()[0]
    naive = ev.regression_metrics(test.select("label", F.lit(mean).alias("prediction"))).first()
    assert m["rmse"] < naive["rmse"] and m["r2"] <= 1


def test_forest_rows_take_no_more_partitions_than_cores(spark, planted):
    cores = spark.sparkContext.defaultParallelism
    spread = planted[0].repartition(4 * cores)
    rows = md.fit_rows(spread, FEATURES)
    assert rows.rdd.getNumPartitions() <= cores and rows.count() == spread.count()


def test_bundle_round_trip_and_refusal(spark, planted, tmp_path):
    _, test, bundle = planted
    path = str(tmp_path / "bundle")
    md.save_bundle(spark, bundle, path)
    again = md.load_bundle(spark, path)
    assert again.features == list(FEATURES)
    a = md.predict(bundle, test, ["i"]).withColumnRenamed("prediction", "a")
    b = md.predict(again, test, ["i"]).withColumnRenamed("prediction", "b")
    assert a.join(b, "i").where(F.col("a") != F.col("b")).count() == 0
    with pytest.raises(md.BundleError, match="lack saved features"):
        md.predict(again, test.drop("lag_7"), ["i"])
    for part in ["forest", "scaler", "features", "ranking"]:
        broken = str(tmp_path / f"no_{part}")
        md.save_bundle(spark, bundle, broken, parts=[p for p in md.BUNDLE_PARTS if p != part])
        with pytest.raises(md.BundleError, match=part):
            md.load_bundle(spark, broken)
