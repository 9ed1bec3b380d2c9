import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from epipanel.llm.language_model import learn_weights, score_texts


def tokens(text):
    return [*(text or "").lower().split(), None]


def test_counts_base_score_and_held_out_accuracy(spark, documents, tmp_path):
    rng = random.Random(5)
    follow = {w: rng.sample(range(60), 3) for w in range(60)}

    def text():
        w, out = rng.randrange(60), []
        for _ in range(rng.randrange(5, 80)):
            w = rng.choice(follow[w])
            out.append(f"Word{w}" if rng.random() < 0.1 else f"word{w}")
        return " \n".join(out)

    rows = [(i, text()) for i in range(300)] + [(300, None), (301, ""), (302, "never seen"), (None, "word1 word2"), (5, "word1"), (5, "word1")]
    held = F.col("doc_id") % 3 == 2
    got = score_texts(documents(rows), held, F.col("doc_id") % 3 == 1, str(tmp_path), chunk_bytes=5_000).collect()
    train = Counter(t for i, x in rows if i is None or i % 3 != 2 for t in tokens(x))
    n, v = sum(train.values()), len(train)
    expected = sorted(((i, i is not None and i % 3 == 2, len(tokens(x)), sum(train[t] > 0 for t in tokens(x)), n,
                        round(sum(math.log10((train[t] + 1) / (n + v + 1)) for t in tokens(x)), 6)) for i, x in rows), key=str)
    assert sorted(((*r[:5], round(r.base_score, 6)) for r in got), key=str) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    out = [r for r in got if r.held_out]
    assert sum(r.score for r in out) > 0.75 * sum(r.base_score for r in out)


def test_probabilities_sum_to_one(spark, documents, tmp_path):
    vocabulary = ["a", "b", "c"]
    rows = [(0, "a b a c"), (1, "b a"), (3, "c c a b"), (4, "a b")] + [(100 + k, f"a {w}") for k, w in enumerate([*vocabulary, "unseen"])]
    got = score_texts(documents(rows + [(200, "a")]), F.col("doc_id") >= 100, F.col("doc_id") == 3, str(tmp_path)).collect()
    s = {r.doc_id: 10 ** r.score for r in got}
    assert all(0 < x < 1 for x in s.values()) and s[101] > s[103]


def test_weights_prefer_the_estimate_that_fits():
    cells = np.array([(3 * 120 + 2) * 120 + 30, (9 * 120 + 0) * 120 + 4])
    w = learn_weights(cells, np.array([50.0, 50.0]), 1e-6)
    assert w[3][0] > 0.95 and w[9][1] > 0.95 and np.allclose(w.sum(1), 1)


def test_empty_table(documents, tmp_path):
    assert score_texts(documents([]), F.lit(False), F.lit(False), str(tmp_path)).count() == 0
