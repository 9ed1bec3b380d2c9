import random

from epipanel.llm.line_windows import remove_repeated_lines


def brute_force(rows, window):
    docs = sorted({(i, t) for i, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, kept = set(), {}
    for key in docs:
        text = (key[1] or "").split("\n")
        gone = set()
        for k in range(len(text) - window + 1):
            span = tuple(text[k:k + window])
            if any(x.strip(" \t\r\f\v") for x in span):
                if span in seen:
                    gone.update(range(k, k + window))
                seen.add(span)
        kept[key] = None if key[1] is None else "\n".join(x for k, x in enumerate(text) if k not in gone), len(text) * (key[1] is not None), len(gone)
    return sorted(((i, *kept[i, t]) for i, t in rows), key=str)


def test_equals_brute_force(documents):
    rng = random.Random(1)
    line = lambda: rng.choice(["", " ", "same", "License", *(f"line {k}" for k in range(40))])
    block = [line() for _ in range(6)]
    rows = [(i, "\n".join([line() for _ in range(rng.randrange(12))] + block[:rng.choice([0, 3, 6])] + [line() for _ in range(4)])) for i in range(120)]
    rows += [(7, rows[7][1]), (7, rows[7][1]), (200, None), (201, ""), (None, "a\nb\nc\nd"), (202, "x\na\nb\nc"), (203, "again\n" * 3000), (204, "\n" * 50)]
    got = remove_repeated_lines(documents(rows)).collect()
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_removed_lines) for r in got), key=str) == brute_force(rows, 3)
    assert {r.chunk for r in got} == {"x"}


def test_empty_table(documents):
    assert remove_repeated_lines(documents([])).count() == 0
