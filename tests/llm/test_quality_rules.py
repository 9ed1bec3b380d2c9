import random
from collections import Counter

from pyspark.sql import functions as F

from epipanel.llm.quality_rules import Condition, judge, learn_rules


def brute_force(text):
    text = text or ""
    w = text.split()
    spans = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
    count, inside = Counter(spans), set()
    for k, s in enumerate(spans):
        if count[s] > 1:
            inside.update(range(k, k + 8))
    told = [x for x in text.split("\n") if x.split()]
    return len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(told) - len(set(told)), len(inside)


def test_counts_equal_brute_force(documents):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(["a", "é", "the", "#", "|"]) + rng.choice([" ", " ", "\n", "\t ", "\n\n"]) for _ in range(rng.randrange(90)))) for i in range(200)]
    block = " ".join(f"w{k}" for k in range(11))
    rows += [(300, None), (301, ""), (302, f"{block} x {block}"), (303, f"{block} {block} {block}"), (304, "na " * 5000), (None, "x"), (304, "x")]
    got = judge(documents(rows), [(Condition("symbols_per_word", True, 0.5), Condition("n_words", False, 1e9))]).collect()
    for (i, text), r in zip(sorted(rows, key=str), sorted(got, key=lambda r: str((r.doc_id, r.text)))):
        q, (n, _, symbols, _, again) = r.quality, brute_force(text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == brute_force(text), text
        assert q.base_failed == (n < 20 or 100 * again > 30 * n)
        assert q.kept == (not q.base_failed and symbols <= 0.5 * n)


def test_rules_find_planted_conjunctions(spark):
    rng = random.Random(9)
    rows = [(rng.random(), rng.random(), rng.random(), rng.randrange(3) == 0) for _ in range(6000)]
    bad = "a > 0.8 and b < 0.3 or c > 0.9"
    data = spark.createDataFrame(rows, "a double, b double, c double, f boolean").withColumn("bad", F.expr(bad))
    rules = learn_rules(data, ["a", "b", "c"], F.col("bad"), F.col("f"), ranges=10, precision=0.85)
    from epipanel.llm.quality_rules import decide
    told = data.select("bad", decide(rules).isNotNull().alias("hit")).groupBy("bad", "hit").count().collect()
    n = {(r.bad, r.hit): r["count"] for r in told}
    assert n[True, True] > 0.8 * (n[True, True] + n.get((True, False), 0)) and n.get((False, True), 0) < 0.15 * n[True, True]


def test_no_labels_give_no_rules(spark):
    assert learn_rules(spark.createDataFrame([], "a double, bad boolean"), ["a"], F.col("bad"), F.lit(False)) == []
