import base64
import hashlib

import pytest

from epipanel.llm.warc import _in_order, parse, read_archive, record, write_archive

SCHEMA = "page_id long, url string, html string, first string"


@pytest.mark.parametrize("least", [0, 4])
def test_round_trip(spark, tmp_path, least):
    texts = ["<p>é</p>", "", None, "x\r\n\r\ny", "abc", "long " * 9000]
    rows = [(i, None if i % 7 == 0 else f"http://h/ {i}", texts[i * i % 6], "clash") for i in range(90)]
    rows += [(5, *rows[5][1:]), (None, "http://n", "abc", None), (500, "u", "only", None)]
    folder = str(tmp_path / "a")
    manifest = write_archive(spark.createDataFrame(rows, SCHEMA), folder, file_bytes=600, revisit_bytes=least).collect()
    assert sum(m.records for m in manifest) == len(rows) and len(manifest) > 5
    first = {}
    for i, _, html, _ in rows:
        if i is not None and len((html or "").encode()) >= least:
            first[html or ""] = min(first.get(html or "", i), i)
    expected = []
    for i, _, html, _ in rows:
        data = (html or "").encode()
        refers = first.get(html or "") if i is not None else None
        refers = None if refers == i else refers
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers,
                         data if refers is None else None))
    got = [(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is None else bytes(r.payload))
           for r in read_archive(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_damage_is_noticed():
    # The corrupted archive is made up for this test.
    import gzip
    good = gzip.decompress(record("1", "u", b"payload", None))
    with pytest.raises(ValueError):
        list(parse(gzip.compress(good.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))))


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "e"))
    assert read_archive(spark, str(tmp_path / "e")).count() == 0


def test_payloads_are_shuffled_once(spark, capsys):
    rows = spark.range(9).selectExpr("id", "'u' url", "encode(string(id % 3), 'UTF-8') payload")
    _in_order(rows, 0, 2).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange" in step and "payload#" in step.partition("Arguments")[0] for step in steps) == 1
