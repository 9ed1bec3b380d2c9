import random

import pytest
from pyspark.sql import functions as F

from epipanel.llm.mixing import fair_targets, mix_sources, route


def test_targets_stop_at_the_limit_and_share_the_excess():
    assert fair_targets([100, 1000, 1000], [5, 2, 1], 1500, 2) == [200, pytest.approx(1300 * 2 / 3), pytest.approx(1300 / 3)]
    assert fair_targets([10, 0], [1, 1], 30, 2) == [20, 0] and fair_targets([], [], 0, 2) == []


def test_flow_uses_overlap_before_repeats():
    # "b" alone cannot meet its quota; the documents in both sources fill it without a second copy.
    assert route({("a",): 100, ("a", "b"): 50, ("b",): 20}, {"a": 100, "b": 70}, 2) == {("a",): 100, ("a", "b"): 50, ("b",): 20}
    taken = route({("a",): 10, ("b",): 100}, {"a": 20, "b": 30}, 2)
    assert taken == {("a",): 20, ("b",): 30}


def test_sources_near_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice(["hot", "hot", "x", "y", None])], rng.randrange(1, 60)) for i in range(3000)]
    rows += [(7, *rows[7][1:]), (None, ["x"], 5), (5000, ["x"], 0), (5001, None, 9), (5002, [], 9), (5003, ["x", "y"], 40)]
    docs = spark.createDataFrame(rows, "id long, s array<string>, n long").withColumn("copies", F.lit("clash"))
    got, told = mix_sources(docs, "s", "n", "id")
    again = mix_sources(docs.repartition(3), "s", "n", "id")[0]
    taken = got.collect()
    assert sorted(map(str, taken)) == sorted(map(str, again.collect())) and len(taken) == len(rows)
    assert all(0 <= r.copies <= 2 for r in taken) and not any(r.copies for r in taken if not r.n or not r.s)
    for r in told.collect():
        words = sum(x.copies * x.n for x in taken if x.s and r.name in x.s)
        assert abs(words - r.target) <= 100, (r, words)


def test_empty_table(spark):
    got, _ = mix_sources(spark.createDataFrame([], "id long, s array<string>, n long"), "s", "n", "id")
    assert got.count() == 0
