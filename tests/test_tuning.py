"""Forest settings chosen forward in time, and forecast ranges from past errors."""

import datetime as dt
import math
import random

import pytest
from epipanel.plans.evaluation import with_intervals
from epipanel.plans.model import ForestParams, load_bundle


def split_rows(spark, test_label):
    rng = random.Random(3)
    rows = []
    for p in range(1, 121):
        x = rng.choice([0.25, 0.75])
        rows.append(("1", dt.date(2024, 1, 1) + dt.timedelta(p), x, float(x > 0.5) if p <= 96 else test_label, p, "train" if p <= 96 else "test"))
    return spark.createDataFrame(rows, "entity string, obs_date date, x double, label double, position long, split string")


@pytest.mark.parametrize("sizes", [{"a": 9, "b": 8, "c": 40}, {"a": 3}, {}])
def test_ranges_equal_sorted_errors(spark, tmp_path, sizes):
    rng = random.Random(5)
    past = [(e, float(rng.randrange(30)), rng.random() * 30) for e, n in sizes.items() for _ in range(n)]
    forecasts = spark.createDataFrame([(e, 4.0) for e in "abcd"], "entity string, prediction double")
    got = with_intervals(forecasts, spark.createDataFrame(past, "entity string, label double, prediction double"), str(tmp_path / "ranked")).collect()
    assert len(got) == 4
    for r in got:
        own = [abs(y - p) for e, y, p in past if e == r.entity]
        errors = sorted(own if len(own) >= 9 else [abs(y - p) for _, y, p in past])
        if not errors:
            assert (r.margin, r.lower, r.coverage, r.n_errors) == (None, None, None, 0)
            continue
        margin = errors[min(len(errors), math.ceil(9 * (len(errors) + 1) / 10)) - 1]
        assert (r.margin, r.n_errors, r.upper, r.lower) == (margin, len(errors), 4 + margin, max(0, 4 - margin))
        assert r.coverage == sum(e <= margin for e in errors) / len(errors) >= 0.9
