"""Plain statements of near-duplicate groups, and texts to try them on."""

import random


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                root[find(i)] = find(j)
    groups = {}
    for i, (key, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(key)
    least = {g: min((k for k in keys if k is not None), default=None) for g, keys in groups.items()}
    return sorted(((key, len(x), least[find(i)]) for i, ((key, _), x) in enumerate(zip(rows, sets))), key=str)


def similar_texts(seed):
    """Invented rows of (id, text): families of edited copies, shared passages, and null, blank, repeated and long texts."""
    rng = random.Random(seed)
    words = [f"W{k}" for k in range(300)]
    passage = rng.choices(words, k=25)
    rows = []
    while len(rows) < 330:
        text = rng.choices(words, k=rng.choice([3, 5, 8, 12, 20, 60, 300]))
        if rng.random() < 0.4:
            text[3:3] = passage
        rows.append((len(rows), " ".join(text)))
        for _ in range(rng.choice([0, 0, 1, 2, 12])):
            other = list(text)
            for _ in range(rng.randrange(1 + len(text) // 25)):
                at = rng.randrange(len(other))
                other[at:at + rng.randrange(2)] = rng.choices(words, k=1)
            rows.append((len(rows), " ".join(other).lower()))
    return rows + [(5, rows[5][1]), (900, None), (901, " \n"), (902, None), (None, rows[7][1]), (None, "alone here"), (903, "w1 " * 3000)]
