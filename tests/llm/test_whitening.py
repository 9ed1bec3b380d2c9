import math
from decimal import Decimal

import numpy as np
import pytest

from epipanel.llm.whitening import whiten, whitened_embeddings


def brute_force(vectors, weigh=False, components=16):
    """(n, deviation and coordinates of each sound vector, explained shares), with plain integers and NumPy."""
    sound = [v for v in vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    xs = [tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for v in sound]
    fit = xs if weigh else sorted(set(xs))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    away = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in fit])
    spread, axes = np.linalg.eigh(away.T @ away / n)
    spread, axes = spread[::-1], axes[:, ::-1]
    deviation = [sum((n * x - s) ** 2 for x, s in zip(v, sums)) for v in xs]
    own = np.array([[(n * x - s) / n for x, s in zip(v, sums)] for v in xs])
    return n, deviation, (own @ axes / np.sqrt(np.maximum(spread, 1e-300)))[:, :components], (spread / spread.sum())[:components]


def check(rows, vectors, weigh=False):
    n, deviation, whitened, explained = brute_force(vectors, weigh)
    shape = whitened.shape
    assert len(rows) == shape[0] * shape[1]
    got = np.array([r.whitened for r in rows]).reshape(shape)
    signs = np.sign((got * whitened).sum(axis=0))
    assert np.allclose(got, whitened * signs, atol=1e-6)
    assert np.allclose([r.explained for r in rows[:shape[1]]], explained, rtol=1e-6)
    assert [r.deviation for r in rows[::shape[1]]] == deviation
    assert {r.n for r in rows} == {n} and len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-6


def test_registered_result_equals_brute_force(spark, sf_small):
    rows = whitened_embeddings(spark, sf_small).orderBy("vec_id", "component").collect()
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet").orderBy("vec_id").collect()
    check(rows, [r.embedding for r in table])


@pytest.mark.parametrize("weigh", [False, True])
def test_odd_vectors(spark, tmp_path, weigh):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(40, 5)).astype(np.float32)]
    vectors += [vectors[0]] * 60 + [None, [], [1.0, None, 0.0, 0.0, 0.0], [1.0, float("nan"), 0.0, 0.0, 0.0], [float("inf")] * 5]
    rows = spark.createDataFrame([(k, v, "a") for k, v in enumerate(vectors)], "id long, embedding array<float>, x string")
    got = whiten(rows, str(tmp_path), count_copies=weigh, hot=10).orderBy("row.id", "component").collect()
    check(got, vectors, weigh)
    assert {r.row.x for r in got} == {"a"}


def test_flat_dimensions_and_short_vectors(spark, tmp_path):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 2.0]), (3, [1.0])], "id long, embedding array<double>")
    got = {(r.row.id, r.component): r for r in whiten(rows, str(tmp_path)).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert abs(got[1, 1].whitened) == pytest.approx(1) and got[1, 2].whitened is None and got[1, 1].explained == pytest.approx(1)
    assert got[1, 1].deviation == Decimal(64 ** 2)


def test_no_sound_vector(spark, tmp_path):
    for k, table in enumerate(([], [(1, None)], [(1, [])])):
        assert whiten(spark.createDataFrame(table, "id long, embedding array<float>"), f"{tmp_path}/{k}").count() == 0
