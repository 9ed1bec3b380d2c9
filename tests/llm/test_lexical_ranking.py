import math
import random
import re
from collections import Counter

import pytest

from epipanel.llm.lexical_ranking import documents_for_benchmark_items, search, write_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k=10):
    """The formula over every pair of a query and a document, in plain integers."""
    counts = [Counter(terms(text)) for _, text in docs]
    n, length = sum(1 for c in counts if c), sum(c.total() for c in counts)
    df = Counter(term for c in counts for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * f + 1))) for t, f in df.items()}
    out = []
    for query_id, text in queries:
        scores = []
        for (doc_id, _), c in zip(docs, counts):
            m = 10 + 90 * c.total() * n // length if length else 0
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(query_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,shard_postings", [(1, 3_000), (2, 2_000_000)])
def test_equals_brute_force(spark, documents, tmp_path, seed, shard_postings):
    rng = random.Random(seed)
    words = [f"Wört{k}" if k % 3 else f"w{k}" for k in range(400)]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(words, [1 / (k + 1) for k in range(400)], k=rng.choice([1, 5, 30, 300]))) for _ in range(1500)]
    rows = list(enumerate(texts)) + [(2000, None), (2001, " .,- "), (2002, texts[3]), (2003, texts[3]), (None, texts[3]), (2004, "w1 " * 70_000)]
    asked = [(k, " ".join(rng.choices(words, k=rng.choice([1, 4, 60])))) for k in range(40)] + [(0, texts[3]), (0, texts[3]), (None, "W1"), (7, None), (8, "?"), (9, "unseen")]
    write_index(documents(rows).repartition(3), f"{tmp_path}/index", shard_postings=shard_postings)
    queries = spark.createDataFrame(asked, "item_id long, text string")
    got = search(spark.read.parquet(f"{tmp_path}/index"), queries, f"{tmp_path}/found", query_bytes=4_000).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, asked)


def test_registered_ranking_equals_brute_force(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{t}.parquet").select(k, "text").collect() for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, documents_for_benchmark_items(spark, sf_small).collect()), key=str) == brute_force(docs, items)


def test_empty_tables(spark, documents, tmp_path):
    none, some = documents([]), documents([(1, "a b")])
    for k, (docs, queries) in enumerate([(none, some), (some, none), (none, none)]):
        write_index(docs, f"{tmp_path}/{k}/index")
        found = search(spark.read.parquet(f"{tmp_path}/{k}/index"), queries, f"{tmp_path}/{k}/found", id_col="doc_id")
        assert found.count() == 0
