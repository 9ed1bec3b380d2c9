import datetime as dt

from epipanel.plans import deliveries as dl

# Made-up station files: quoted and reordered fields, an unnamed field, a name with a separator, odd dates, broken uploads.
FILES = [
    (1, "12-a.csv", 'Data Medicao;RAIN;_codigo;\n2024-01-01;1,5;7;\n2024-01-02;null;8;x;y\n01/02/2024;3;3;\n'),
    (2, "12-a.csv", '\r\n"_codigo";"Data  Medicao";"RAIN "\r\n"8";"2024-01-02";"-"\r\n"7";"2024-01-01";"1.50"\r\n'),
    (3, "12-a.csv", '_codigo;Data Medicao;RAIN\n7;2024-01-01;2\n9;2024-01-03\n'),
    (4, "12-a.csv", "Data Medicao;RAIN\n"),
    (5, "12-b.csv", 'Data Medicao;"WIND; ""max"""\n2024-01-03;4\n2024-01-03;6\n'),
    (6, "13.csv", ""),
]


def tables(spark):
    rows = [(k, name, dt.datetime(2024, 2, k), text) for k, name, text in FILES]
    uploads = spark.createDataFrame(rows, "upload_id long, file_name string, uploaded_at timestamp_ntz, content string")
    return uploads, dl.delivered_lines(uploads)


def test_every_measure_is_smoothed(spark):
    got = dl.smoothed_measures(dl.current_deliveries(tables(spark)[1])).collect()
    first, third = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    assert sorted(map(tuple, got), key=str) == sorted([
        ("12", first, "RAIN", 2.0, 2.0, 2.0), ("12", third, "RAIN", None, 2.0, 2.0),
        ("12", first, "_codigo", 7.0, 7.0, 7.0), ("12", third, "_codigo", 9.0, 7.0, 7.0),
        ("12", first, "WIND_max", None, None, None), ("12", third, "WIND_max", 5.0, None, None)], key=str)


def test_changes_between_uploads(spark):
    got = dl.upload_changes(*tables(spark)).drop("file_name").collect()
    assert sorted(map(tuple, got)) == [
        (1, None, "new", 2, 0, 0, 0), (2, 1, "repeat", 2, 0, 0, 0), (3, 2, "changed", 2, 1, 1, 1),
        (4, 3, "changed", 0, 0, 2, 0), (5, None, "new", 1, 0, 0, 0), (6, None, "new", 0, 0, 0, 0)]
