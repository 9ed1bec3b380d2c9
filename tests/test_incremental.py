import datetime as dt

from pyspark.sql import functions as F

from epipanel.plans import notifications as nt
from epipanel.plans import weather as wt
from epipanel.sources.tables import MEASURES, read_table
from epipanel.streaming.incremental import notification_load, weather_load


def test_reloaded_file_without_valid_dates_leaves_no_stale_rows(spark, tmp_path):
    files = lambda *rows: spark.createDataFrame([(n, dt.datetime.fromisoformat(t)) for n, t in rows], "file_name string, uploaded_at timestamp_ntz")
    lines = lambda *rows: spark.createDataFrame([(*r, *["1,5"] * len(MEASURES)) for r in rows],
                                                "file_name string, line_no int, data_medicao string, " + ", ".join(f"{m} string" for m in MEASURES))
    days = [("11.csv", 1, "2024-01-01"), ("11.csv", 2, "2024-01-02"), ("22.csv", 1, "2024-01-01")]
    state = str(tmp_path)
    first = weather_load(spark, files(("11.csv", "2024-02-01"), ("22.csv", "2024-02-01")), lines(*days), state, "2024-02-02 00:00:00")
    assert first.count() == 3
    again = weather_load(spark, files(("11.csv", "2024-03-01"), ("22.csv", "2024-02-01")), lines(("11.csv", 1, "01/01/2024"), days[2]), state,
                         "2024-03-02T00:00:00")
    assert [r.entity for r in again.collect()] == ["22"]
    assert again.columns == wt.smoothed(wt.daily_readings(wt.typed_readings(lines(*days)))).columns and again.where(F.col("obs_date").isNull()).count() == 0


def test_whole_tables_and_changes_give_the_same_versions(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "case_notifications")
    cuts = ["2023-01-01 00:00:00", "2023-07-01 00:00:00", "2024-01-01 00:00:00", "2024-07-01 00:00:00", "9999-12-31 00:00:00"]
    for cut in cuts:
        got = notification_load(spark, lines, str(tmp_path), cut, compact_every=2)
    expected = nt.current_versions(lines)
    assert sorted(p.name for p in (tmp_path / "whole").glob("run=*")) == ["run=2", "run=4"]
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_weather_runs_write_only_touched_municipalities(spark, sf_mid, tmp_path):
    files, readings = read_table(spark, sf_mid, "weather_files"), read_table(spark, sf_mid, "weather_readings")
    times = sorted(r[0] for r in files.select("uploaded_at").distinct().collect())
    written = []
    for k, cut in enumerate([*times[len(times) // 3::3], times[-1]]):
        got = weather_load(spark, files, readings, str(tmp_path), str(cut), compact_every=2)
        run = max(int(p.name[4:]) for p in (tmp_path / "files").glob("run=*"))
        if k % 3 != 2:  # after two more runs everything is written together
            table = spark.read.parquet(f"{tmp_path}/smoothed/run={run}")
            touched = spark.read.parquet(f"{tmp_path}/files/run={run}").select("entity").distinct()
            assert table.join(touched, "entity", "left_anti").count() == 0
            written.append(table.count())
    known = readings.join(files, "file_name", "left_semi")
    expected = wt.smoothed(wt.daily_readings(wt.typed_readings(known)))
    assert got.count() == expected.count() > written[-1]
    rounded = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in expected.dtypes]
    assert got.select(rounded).exceptAll(expected.select(rounded)).count() == 0
