"""Hand cases for standardization and regression metrics."""

import math

import pytest

from epipanel.plans.evaluation import collect_stats, regression_metrics, scaled_columns, scaler_statistics


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    stats = scaler_statistics(df, ["x", "c"])
    s = {r["feature"]: r for r in stats.collect()}
    assert math.isclose(s["x"]["std"], math.sqrt(2 / 3)) and s["c"]["std"] == 0 and s["c"]["scale"] == 1.0
    scaled = df.select(*scaled_columns(collect_stats(stats), ["x", "c"])).orderBy("x").collect()
    assert [round(r["x"], 6) for r in scaled] == [-1.224745, 0.0, 1.224745]
    assert all(r["c"] == 0 for r in scaled)


def test_rmse_and_r2(spark):
    df = spark.createDataFrame(list(zip([3.0, 0.0, 2.0, 7.0], [2.5, 0.0, 2.0, 8.0])), "label double, prediction double")
    r = regression_metrics(df).first()
    assert r["n_test"] == 4
    assert math.isclose(r["rmse"], 0.559017, rel_tol=1e-5) and math.isclose(r["r2"], 0.951923, rel_tol=1e-5)


def test_r2_constant_labels(spark):
    exact = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    off = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0)], "label double, prediction double")
    assert regression_metrics(exact).first()["r2"] == 1.0
    assert regression_metrics(off).first()["r2"] == 0.0


@pytest.mark.parametrize("n", [0, 1, 4, 5, 11, 23])
def test_labels_by_key_equal_labels_by_position(spark, n):
    from epipanel.operators.splits import holdout_split, label_holdout

    rows = spark.createDataFrame([(f"e{i * i % 4}", i) for i in range(n)], "entity string, day int")
    expected = holdout_split(rows, "entity", "day").select("entity", "day", "split").collect()
    labelled = label_holdout(rows, "entity", "day")
    assert sorted(labelled.collect()) == sorted(expected)
