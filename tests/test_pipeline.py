"""End-to-end hand case: one municipality over ten days, then one forecast request.

Entity 317010, 2024-01-01 to 2024-01-10.  On day d the mean temperature is
10*d and there are d notifications, except none on day 3.  The attribute row
has code 3170107, sanitation '61,5' and a name.  The request uploads the
readings of days 3 to 9 (newest first) and counts D-1..D-7 = 9, 8, 7, 6, 5, 4, 0.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from epipanel.jobs import panel as panel_jobs
from epipanel.sources.tables import SCHEMAS

DAY0 = dt.date(2024, 1, 1)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Notification lines, readings, attributes and requests are all made up for the test.
    folder = str(tmp_path_factory.mktemp("tables"))
    lines, n = [], 0
    for d in range(1, 11):
        for _ in range(0 if d == 3 else d):
            n += 1
            day = DAY0 + dt.timedelta(days=d - 1)
            lines.append((n, "notif_2024_000_00.csv", day.strftime("%Y%m%d"), None, "317010", "F", "10",
                          dt.datetime(2024, 2, 1), None))
    # an invalid line and a line of another municipality without weather
    lines.append((n + 1, "notif_2024_000_00.csv", "2024011", None, "317010", "F", "10", dt.datetime(2024, 2, 1), None))
    lines.append((n + 2, "notif_2024_000_00.csv", "20240105", None, "999990", "M", "5", dt.datetime(2024, 2, 1), None))
    write(spark, folder, "case_notifications", lines)
    write(spark, folder, "weather_files", [("317010.csv", "Data Medicao;TEMP. MEDIA DO DIA (°C)", None,
                                            dt.datetime(2024, 2, 1))])
    write(spark, folder, "weather_readings", [
        ("317010.csv", d, (DAY0 + dt.timedelta(days=d - 1)).isoformat(), None, None, f"{10 * d},0", None, None, None)
        for d in range(1, 11)])
    write(spark, folder, "municipalities", [(3170107, "Alfa", "MG", 1000, 61.0, "61,5", 2.0, "10,1")])
    write(spark, folder, "forecast_requests", [
        ("r1", dt.datetime(2024, 1, 10, 8), "3170107", "up.csv", ["9", "8", "7", "6", "5", "4", "0"]),
        ("r2", dt.datetime(2024, 1, 10, 9), "abc", "up.csv", ["9", "8", "", "6", "5", "4", "0"]),
        ("r3", dt.datetime(2024, 1, 10, 9), "3170107", "up.csv", ["9", "8", "3.0", "6", "5", "4", "0"]),
        ("r4", dt.datetime(2024, 1, 10, 9), "3170107", "up.csv", ["9", "8", "-2", "6", "5", "4", "0"]),
    ])
    readings = []
    for rid in ["r1", "r2", "r3", "r4"]:
        for pos, d in enumerate(range(9, 2, -1)):
            readings.append((rid, pos + 1, (DAY0 + dt.timedelta(days=d - 1)).isoformat(),
                             None, None, f"{10 * d}", None, None, None))
    write(spark, folder, "request_readings", readings)
    return folder


def test_panel_rows(spark, tables):
    panel = panel_jobs.build_panel(spark, tables).orderBy("obs_date").collect()
    assert len(panel) == 10
    assert [r["temp_mean_c_ma7"] for r in panel] == [10, 10, 15, 20, 25, 30, 35, 40, 50, 60]
    assert [r["cases"] for r in panel] == [1, 2, 0, 4, 5, 6, 7, 8, 9, 10]
    assert all(r["saneamento_pct"] == 61.5 and r["nome"] == 0 for r in panel)
    assert len(panel[0].asDict()) == 22


def test_training_rows(spark, tables):
    rows = panel_jobs.build_training_set(spark, tables).orderBy("obs_date").collect()
    assert [r["obs_date"] for r in rows] == [dt.date(2024, 1, 8), dt.date(2024, 1, 9)]
    a, b = rows
    assert (a["temp_mean_c_ma7"], a["temp_mean_c_ma10"], a["lag_2"], a["lag_4"], a["lag_7"],
            a["dia_da_semana"], a["label"]) == (40, 40, 6, 4, 1, 0, 9)
    assert (b["temp_mean_c_ma7"], b["temp_mean_c_ma10"], b["lag_2"], b["lag_4"], b["lag_7"],
            b["dia_da_semana"], b["label"]) == (50, 45, 7, 5, 2, 1, 10)
    assert "cases" not in a.asDict()


def test_unmatched_counts(spark, tables):
    got = {r["entity"]: (r["cases_total"], r["cases_unmatched"], r["has_weather"])
           for r in panel_jobs.unmatched_case_counts(spark, tables).collect()}
    assert got == {"317010": (52, 0, True), "999990": (1, 1, False)}


def test_correlation_null_for_constant(spark):
    from epipanel.plans.panel import case_weather_correlation

    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 3, 5.0), ("b", 3, 6.0), ("c", 1, 1.0)],
                               "entity string, cases bigint, temp_mean_c_ma7 double")
    got = {r["entity"]: r["corr"] for r in case_weather_correlation(df).collect()}
    assert math.isclose(got["a"], 1.0) and got["b"] is None and got["c"] is None
