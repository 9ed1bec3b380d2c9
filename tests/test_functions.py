"""Hand-computed cases for the column expressions and window operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from epipanel.functions.calendar import calendar_columns, week_start
from epipanel.functions.parsing import (drop_check_digit, extract_number, is_integer_text, parse_compact_date,
                                        parse_decimal, parse_iso_date, zero_non_finite)
from epipanel.operators.windows import fill_gaps, trailing_mean_columns


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")


def column(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_zero_non_finite(spark):
    df = one_col(spark, [None, float("nan"), float("inf"), float("-inf"), 2.5], "double")
    assert column(df, zero_non_finite("v")) == [0.0, 0.0, 0.0, 0.0, 2.5]


def test_parse_compact_date(spark):
    df = one_col(spark, ["20240105", "20240230", "2024-01-05", "2023011", "2O230415", "", None, "20240229"])
    assert column(df, parse_compact_date("v")) == [dt.date(2024, 1, 5), None, None, None, None, None, None,
                                                   dt.date(2024, 2, 29)]


def test_parse_iso_date(spark):
    df = one_col(spark, ["2024-01-05", "05/01/2024", "2024-02-30", None])
    assert column(df, parse_iso_date("v")) == [dt.date(2024, 1, 5), None, None, None]


def test_drop_check_digit(spark):
    df = one_col(spark, [3170107, 1234567, 317010, -15, None], "bigint")
    assert column(df, drop_check_digit("v")) == ["317010", "123456", "31701", "-2", None]
    texts = ["+3170107", "0317010", "-0", "-10", "-5", "7", "1" * 40]
    assert column(one_col(spark, texts), drop_check_digit("v")) == [str(int(t) // 10) for t in texts]


def test_parse_decimal(spark):
    df = one_col(spark, ["12,5", " 3.25 ", "-", "", None, "abc", "-0,5"])
    assert column(df, parse_decimal("v")) == [12.5, 3.25, None, None, None, None, -0.5]


def test_extract_number(spark):
    df = one_col(spark, ["12,5", "1.234,56", "abc -3,5 x", ",5", "1e-05", "Porto Velho", "≈ 45,2", "sem dado (2019)"])
    assert column(df, extract_number("v")) == [12.5, 1.234, -3.5, 0.5, 1.0, None, 45.2, 2019.0]


def test_integer_text(spark):
    df = one_col(spark, ["3", " -2 ", "3.0", "x", "", None, "+7"])
    assert column(df, is_integer_text("v")) == [True, True, False, False, False, False, True]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "obs_date date")
    r = df.select(*calendar_columns("obs_date"), week_start("obs_date").alias("w")).first()
    assert (r["mes"], r["dia_da_semana"]) == (1, 0)
    assert math.isclose(r["sin_mes"], 0.5) and math.isclose(r["cos_mes"], 0.8660254, rel_tol=1e-6)
    assert r["w"] == dt.date(2024, 1, 1)
    sunday = spark.createDataFrame([(dt.date(2024, 1, 7),)], "obs_date date")
    assert sunday.select(week_start("obs_date")).first()[0] == dt.date(2024, 1, 1)


def test_trailing_mean_seven_rows(spark):
    vals = [10, None, 30, 40, 50, 60, 70, 80, 90]
    df = spark.createDataFrame([("e", dt.date(2024, 1, i + 1), None if v is None else float(v))
                                for i, v in enumerate(vals)], "entity string, obs_date date, m double")
    got = [r[0] for r in df.select(*trailing_mean_columns(["m"], ["entity"], ["obs_date"], (7,)))
           .orderBy(F.col("m_ma7").asc_nulls_first()).collect()]
    expected = [None, 10, 10, 20, 26.666667, 32.5, 38, 43.333333, 55]
    assert got[0] is None
    assert all(math.isclose(a, b, rel_tol=1e-6) for a, b in zip(sorted(got[1:]), sorted(expected[1:])))


def test_backward_then_forward_fill(spark):
    vals = [None, 1.0, None, 3.0, None]
    df = spark.createDataFrame([("e", i, v) for i, v in enumerate(vals)] + [("f", 0, None)],
                               "entity string, d int, x double")
    got = fill_gaps(df, ["x"], ["entity"], ["d"]).orderBy("entity", "d").collect()
    assert [r["x"] for r in got if r["entity"] == "e"] == [1.0, 1.0, 3.0, 3.0, 3.0]
    assert [r["x"] for r in got if r["entity"] == "f"] == [None]


@pytest.mark.parametrize("n,test", [(10, 2), (11, 3), (1, 1), (5, 1)])
def test_holdout_sizes(spark, n, test):
    from epipanel.operators.splits import holdout_split

    df = spark.createDataFrame([(f"e{i % 3}", i) for i in range(n)], "entity string, d int")
    out = holdout_split(df, "entity", "d").collect()
    assert sum(r["split"] == "test" for r in out) == test
    assert sorted(r["position"] for r in out) == list(range(1, n + 1))
    ordered = sorted(out, key=lambda r: (r["entity"], r["d"]))
    assert [r["position"] for r in ordered] == list(range(1, n + 1))


def test_group_holdout_split_matches_brute_force(spark):
    from epipanel.operators.splits import group_holdout_split, test_size

    rows = [(f"m{i % 7}", d) for i in range(7) for d in range(3)] + [(None, 0), (None, 1), ("m0", 9)]
    df = spark.createDataFrame(rows, "entity string, d int")
    out = group_holdout_split(df, "entity").collect()
    assert len(out) == len(rows)
    label = {}
    for r in out:
        assert label.setdefault(r["entity"], r["split"]) == r["split"]
    hashes = {r["entity"]: r["h"] for r in
              df.select("entity").distinct().withColumn("h", F.xxhash64("entity")).collect()}
    order = sorted(hashes, key=lambda g: (hashes[g], "" if g is None else g))
    held = set(order[len(order) - test_size(len(order)):])
    assert {g for g, s in label.items() if s == "test"} == held
    assert len(held) == 2
