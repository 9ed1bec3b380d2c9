import numpy as np
import pytest

from epipanel.llm.near_duplicates import Slices, near_duplicates
from tests.llm.groups import brute_force, similar_texts


@pytest.mark.parametrize("width,percent,seed", [(4, 85, 1), (5, 80, 2), (2, 70, 3), (2, 50, 4)])
def test_equals_brute_force(spark, documents, tmp_path, width, percent, seed):
    rows = similar_texts(seed)
    got = near_duplicates(documents(rows), str(tmp_path), width, percent, chunk_bytes=20_000).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, width, percent)


@pytest.mark.parametrize("percent", [20, 50, 60, 62, 85])
def test_sets_of_the_most_different_sizes_share_a_key(percent):
    rng, slices = np.random.default_rng(percent), Slices(percent)
    for small in range(1, 150):
        large = np.sort(rng.integers(0, 1 << 63, small * 100 // percent, dtype=np.uint64))
        found = np.concatenate([np.sort(rng.permutation(large)[:small]), large])
        keys, owner = slices.keys(found, np.array([0, small, len(found)]), np.zeros(len(found), bool))
        assert np.isin(keys[owner == 0], keys[owner == 1]).any(), small


def test_empty_table(documents, tmp_path):
    assert near_duplicates(documents([]), str(tmp_path)).count() == 0


def test_each_step_removes_its_shuffle_files(spark, documents, tmp_path, monkeypatch):
    from epipanel.llm import near_duplicates as nd

    setting, seen, link = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], nd._link
    monkeypatch.setattr(nd, "_link", lambda *args: seen.append(spark.conf.get(setting)) or link(*args))
    before = spark.conf.get(setting)
    assert nd.near_duplicates(documents([(1, "a b c d e f"), (2, "a b c d e f"), (3, None)]), str(tmp_path)).count() == 3
    assert seen == ["true"] and spark.conf.get(setting) == before


def test_shingles_of_a_chunk_take_little_memory():
    import tracemalloc

    import pyarrow as pa

    from epipanel.llm.similar_sets import shingle_sets
    from epipanel.llm.words import text_of

    column = pa.array([" ".join(f"w{i * 300 + k}" for k in range(300)) for i in range(3_500)])
    size = column.nbytes
    assert size > 7_000_000
    tracemalloc.start()
    try:
        for _, part in text_of(column).parts():
            shingle_sets(part, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 12 * size
