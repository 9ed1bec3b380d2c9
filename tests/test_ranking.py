"""The skew-safe rank against a per-group sort done in Python, with one dominant group."""

import random

from pyspark.sql import functions as F

from epipanel.operators.ranking import rank_within


def test_rank_within_hot_group(spark, tmp_path):
    rng = random.Random(3)
    rows = [("hot", rng.randint(0, 50), i) for i in range(3000)]
    rows += [(f"g{k}", rng.randint(0, 5), i) for k in range(40) for i in range(rng.randint(1, 30))]
    rows += [(None, 1, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, d int, line int")
    out = rank_within(df, ["g"], [F.col("d").desc_nulls_last(), F.col("line").desc()], "r",
                      str(tmp_path / "ck"), partitions=8).collect()
    assert len(out) == len(rows)
    by_group = {}
    for g, d, line in rows:
        by_group.setdefault(g, []).append((d, line))
    expected = {}
    for g, items in by_group.items():
        for r, (d, line) in enumerate(sorted(items, key=lambda t: (-t[0], -t[1]))):
            expected[(g, d, line)] = r + 1
    assert {(r["g"], r["d"], r["line"]): r["r"] for r in out} == expected
