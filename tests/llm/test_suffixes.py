import random
from collections import Counter

import pytest

from epipanel.llm import suffixes
from epipanel.llm.suffixes import remove_repeated_strings, suffix_order


def brute_force(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for (i, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def test_two_stage_order():
    rng = random.Random(1)
    for text in [b"", b"a", b"aaaa", b"banana", b"abababab\xff", *(bytes(rng.choices(b"ab\x00\xffc", k=rng.randrange(1, 60))) for _ in range(300))]:
        assert suffix_order(text, 100) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("length", [8, 40])
def test_equals_brute_force(documents, length):
    rng = random.Random(length)
    letter = lambda: rng.choice("abcdefgé 漢")
    passages = ["".join(letter() for _ in range(length + rng.randrange(20))) for _ in range(8)]
    rows = [(i, "".join(rng.choice([letter(), letter(), *([rng.choice(passages)] * (rng.random() < 0.02))]) for _ in range(rng.randrange(200)))) for i in range(200)]
    rows += [(3, rows[3][1]), (3, rows[3][1]), (None, rows[4][1] + "x"), (301, None), (302, ""), (303, "na " * 700), (304, "z" * 100), (305, "ab" * 30)]
    got = remove_repeated_strings(documents(rows), length, chunk_bytes=10_000, sort_bytes=2_000).collect()
    assert sorted(((*r[:4], bytes(r.kept)) for r in got), key=str) == brute_force(rows, length)


def test_a_passage_in_very_many_texts_is_not_sorted_in_one_go(documents, monkeypatch):
    rng, sort = random.Random(5), suffixes.repeated_starts

    def small_sort(pieces, length):
        assert sum(map(len, pieces)) < 8_000
        return sort(pieces, length)

    monkeypatch.setattr(suffixes, "repeated_starts", small_sort)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage = letters(30)
    rows = [(i, letters(60) + passage + letters(60)) for i in range(600)]
    # Some texts also share what is around the passage.
    rows += [(600 + i, letters(20) + rows[i][1][50:100] + letters(20)) for i in range(50)]
    got = remove_repeated_strings(documents(rows), 40, chunk_bytes=10_000, sort_bytes=2_000, sample=1).collect()
    assert sorted(((*r[:4], bytes(r.kept)) for r in got), key=str) == brute_force(rows, 40)


def test_empty_table(documents):
    assert remove_repeated_strings(documents([])).count() == 0
