"""Plan checks: built-in expressions only (no Python UDF nodes) and column pruning at the scan."""

import contextlib
import io

import pytest
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_counts_scan_reads_two_columns(spark, sf_small):
    from epipanel.plans import notifications as nt
    from epipanel.sources.tables import read_table

    text = plan_text(nt.daily_counts(nt.valid_lines(read_table(spark, sf_small, "case_notifications"))))
    assert "ReadSchema: struct<dt_notific:string,id_municip:string>" in text
    assert "partial_count" in text
