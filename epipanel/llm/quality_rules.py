"""Quality rules for documents, learned as a decision list from labelled ones.

Sequential covering grows one conjunction of thresholds at a time, prunes it
on documents kept aside, removes what it covers and goes on.  Spark aggregates
the labelled documents to one row per combination of threshold ranges, so what
the driver learns from is bounded by the number of ranges, not of documents.
The list becomes one Spark conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.expressions import BLANKS, has_word, let, lines, words
from epipanel.session import new_run_dir

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What rules may test, from the columns of ``measure``.
SHARES = {
    "n_words": "double(n_words)", "chars_per_word": "word_chars / greatest(n_words, 1)", "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)", "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)"}


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(hashes: Column, width: int = 8) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice in the array of word hashes."""
    starts = F.when(F.size(hashes) > width, F.sequence(F.lit(0), F.size(hashes) - width)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda o: F.filter(o, lambda x, i: x["h"].eqNullSafe(F.get(o, i - 1)["h"])
                                                 | x["h"].eqNullSafe(F.get(o, i + 1)["h"])))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        gaps = let(places, lambda p: F.transform(p, lambda x, i: F.least(F.lit(width), x - F.coalesce(F.get(p, i - 1), F.lit(-width)))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(count(w)))


def measure(text: Column) -> Column:
    """Counts over a whole text as a struct; null counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    chars = _without(text, BLANKS)
    told = let(F.filter(lines(text), has_word), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    of_words = let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda h: F.struct(F.size(h).alias("n"), repeated_words(h).alias("again")))
    return let(of_words, lambda w: F.struct(
        w["n"].cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"), told.cast("long").alias("n_dup_lines"),
        w["again"].cast("long").alias("n_repeat_words"), (F.length(text) - _without(text, CAPITALS)).cast("long").alias("n_capitals")))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


Rule = tuple[Condition, ...]


def decide(rules: Sequence[Rule]) -> Column:
    """The number of the first rule that applies, from 1, or null: an ordered conditional expression."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        hit = F.lit(True)
        for c in rule:
            hit &= c.column()
        out = F.when(hit, k).otherwise(out)
    return out


def learn_rules(labelled: DataFrame, features: Sequence[str], bad: Column, fold: Column, ranges: int = 8, most_rules: int = 12,
                most_conditions: int = 4, precision: float = 0.95, least_cover: int = 5) -> list[Rule]:
    """Rules that single out ``bad`` rows, best first.

    Thresholds are quantiles of each feature.  ``fold`` marks the third or so
    of rows on which rules are pruned.  A rule stays if it covers at least
    ``least_cover`` bad rows and ``precision`` of what it covers is bad, in
    growing and pruning rows together.  Rows with a null label don't count.
    """
    labelled = labelled.select(*features, bad.alias("bad"), F.coalesce(fold, F.lit(False)).alias("aside")).where("bad is not null")
    steps = [k / ranges for k in range(1, ranges)]
    exact = labelled.agg(*[F.percentile_approx(f, steps, 10_000).alias(f) for f in features],
                         *[F.percentile_approx(F.when(F.col("bad"), F.col(f)), steps, 10_000).alias(f"{f}_bad") for f in features]).first()
    cuts = [sorted({*(exact[f] or []), *(exact[f"{f}_bad"] or [])}) for f in features]
    cuts = [c[::2] if len(c) > ranges else c for c in cuts]
    place = [sum(((F.col(f) > t).cast("int") for t in c), F.lit(0)).alias(f"c{k}") for k, (f, c) in enumerate(zip(features, cuts))]
    cells = [(tuple(r[:-3]), r.aside, r.n_bad, r.n_good) for r in labelled.select(*place, "bad", "aside").groupBy(
        *[f"c{k}" for k in range(len(features))], "aside").agg(F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good")).collect()]

    def meets(at: tuple, test: tuple[int, bool, int]) -> bool:
        return (at[test[0]] > test[2]) == test[1]

    def counts(rows, tests) -> tuple[int, int]:
        hit = [r for r in rows if all(meets(r[0], t) for t in tests)]
        return sum(r[2] for r in hit), sum(r[3] for r in hit)

    rules: list[Rule] = []
    while len(rules) < most_rules:
        grow, prune = [c for c in cells if not c[1]], [c for c in cells if c[1]]
        tests: list[tuple[int, bool, int]] = []
        p, n = counts(grow, tests)
        while n and len(tests) < most_conditions:
            options = []
            for f in range(len(features)):
                sums = [[0, 0] for _ in range(len(cuts[f]) + 1)]
                for at, _, b, g in grow:
                    sums[at[f]][0] += b
                    sums[at[f]][1] += g
                b = g = 0
                for k in range(len(cuts[f])):
                    b, g = b + sums[k][0], g + sums[k][1]
                    for above, (x, y) in ((False, (b, g)), (True, (p - b, n - g))):
                        if x:
                            options.append((x * (math.log2(x / (x + y)) - math.log2(p / (p + n))), (f, above, k), x, y))
            if not options or (best := max(options))[0] <= 1e-9:
                break
            tests.append(best[1])
            p, n = best[2:]
            grow = [c for c in grow if meets(c[0], best[1])]
        if not tests:
            break

        def worth(k: int) -> tuple[float, int]:
            b, g = counts(prune, tests[:k])
            return (b - g) / max(1, b + g), -k
        tests = tests[:max(range(1, len(tests) + 1), key=worth)]
        b, g = counts(cells, tests)
        if b < least_cover or b < precision * (b + g):
            break
        rules.append(tuple(Condition(features[f], above, cuts[f][k]) for f, above, k in tests))
        cells = [c for c in cells if not all(meets(c[0], t) for t in tests)]
    return rules


def judge(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text", counts: Column | None = None) -> DataFrame:
    """Add the struct ``quality``: the counts of ``measure``, ``base_failed``, ``rule`` (null if none applies) and ``kept``.

    The base rule fails texts under 20 words and those with over 30 in 100
    words in repeated windows.  A column named ``quality`` is replaced.
    ``counts`` is the result of ``measure`` where it is known already.
    """
    rows = docs.select(F.struct("*").alias("row"), (measure(F.col(text_col)) if counts is None else counts).alias("m")).select("row", "m", "m.*")
    shares = rows.select("row", "m", *[F.expr(e).alias(c) for c, e in SHARES.items()])
    failed = (F.col("m.n_words") < 20) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))
    judged = shares.select("row", "m", failed.alias("failed"), decide(rules).alias("rule"))
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "quality"], F.struct(
        "m.*", F.col("failed").alias("base_failed"), "rule", (~F.col("failed") & F.col("rule").isNull()).alias("kept")).alias("quality"))


def rules_from_labels(counted: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn from all documents with a ``quality`` label, where 0 means bad.

    ``counted`` has ``doc_id`` and the result of ``measure`` as ``counts``, so
    no text is joined or shuffled.
    """
    good = labels.where("quality is not null").select("doc_id", F.col("quality").alias("good"))
    rows = counted.select("doc_id", "counts.*").join(good, "doc_id").select("doc_id", "good", *[F.expr(e).alias(c) for c, e in SHARES.items()])
    return learn_rules(rows, list(SHARES), bad=F.col("good") == 0, fold=F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, by rules learned from all labels.  Each text is measured once."""
    path = f"{new_run_dir(spark, 'document_quality')}/counts"
    spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", measure(F.col("text")).alias("counts")).write.parquet(path)
    counted = spark.read.parquet(path)
    rules = rules_from_labels(counted, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(counted, rules, counts=F.col("counts")).select(
        "doc_id", *[F.col(f"quality.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
