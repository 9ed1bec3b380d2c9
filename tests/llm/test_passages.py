import random

import pytest

from epipanel.llm.passages import remove_repeated_passages


def brute_force(rows, length):
    split = [(float("inf") if i is None else i, (t or "").split()) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - length + 1):
            w = tuple(words[k:k + length])
            first[w] = min(first.get(w, i), i)
    out = []
    for (i, text), (key, words) in zip(rows, split):
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k:k + length])] < key:
                gone.update(range(k, k + length))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.mark.parametrize("length", [6, 50])
def test_equals_brute_force(spark, documents, length):
    rng = random.Random(length)
    word = lambda: rng.choice(["the", "of", "é", "x|y", *(f"w{k}" for k in range(500))])
    passages = [[word() for _ in range(length + rng.randrange(9))] for _ in range(6)]
    rows = []
    for i in range(150):
        words = [word() for _ in range(rng.randrange(120))]
        for p in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(150, rows[3][1]), (150, rows[3][1]), (151, None), (152, ""), (None, rows[4][1]), (None, rows[4][1]),
             (153, "same " * 4000), (154, "same " * 200)]
    got = remove_repeated_passages(documents(rows), length, chunk_bytes=20_000).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_force(rows, length), key=str)


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).count() == 0
