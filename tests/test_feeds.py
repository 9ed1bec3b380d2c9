"""CSV feed scans: columns bind by header name whatever their order in each file."""

import datetime as dt

from pyspark.sql import functions as F


# Every feed file below is made up for the test.
def write_text(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_panel_csv_round_trip(spark, tmp_path):
    from epipanel.sources.sinks import write_csv

    df = spark.createDataFrame([("317010", dt.date(2024, 1, 5), 3, 0.1 + 0.2)], "entity string, obs_date date, cases bigint, x double")
    back = write_csv(df, str(tmp_path / "panel"))
    assert back.collect() == df.collect()
    assert back.where(F.col("x") == 0.1 + 0.2).count() == 1


def test_text_survives_the_delimited_round_trip(spark, tmp_path):
    from epipanel.sources.sinks import write_csv

    rows = [(" 317010 ", 1), ("", 2), (None, 3), ("two\nlines", 4), ('q"u;o', 5), ("back\\slash", 6)]
    df = spark.createDataFrame(rows, "entity string, n int")
    assert sorted(map(tuple, write_csv(df, str(tmp_path / "t")).collect()), key=lambda r: r[1]) == rows


def test_odd_line_ends_in_a_number_give_null(spark):
    from epipanel.functions.parsing import parse_decimal

    df = spark.createDataFrame([("12,5",), ("12,5\u0085",), ("12,5 ",)], "c string")
    assert [r[0] for r in df.select(parse_decimal("c")).collect()] == [12.5, None, None]
