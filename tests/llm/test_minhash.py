import numpy as np
import pytest

from epipanel.llm.minhash import estimate, minima, near_duplicates, one_of_each_group, signatures
from tests.llm.groups import brute_force, similar_texts


@pytest.mark.parametrize("width,percent,seed", [(2, 80, 1), (5, 80, 2), (4, 85, 3)])
def test_equals_brute_force(spark, documents, tmp_path, width, percent, seed):
    rows = similar_texts(seed)
    got = near_duplicates(documents(rows), str(tmp_path), width, percent).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, width, percent)


def test_registered_groups_equal_brute_force(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    got = one_of_each_group(spark, sf_small).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(brute_force(docs, 2, 80))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_estimates_lie_near_the_similarity():
    rng = np.random.default_rng(7)
    for size, common in [(10, 9), (40, 20), (400, 350), (3000, 300)]:
        errors = []
        for _ in range(40):
            x = rng.integers(0, 1 << 63, 2 * size - common, dtype=np.uint64)
            a, b = x[:size], x[size - common:]
            packed = signatures(minima(np.concatenate([a, b]), np.array([0, size, 2 * size]))).view(np.uint64)
            errors.append(estimate(packed[:1], packed[1:])[0] - common / len(x))
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_empty_table(documents, tmp_path):
    assert near_duplicates(documents([]), str(tmp_path)).count() == 0
