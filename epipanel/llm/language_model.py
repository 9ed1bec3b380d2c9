"""Scoring texts with a bigram model smoothed by deleted interpolation.

The probability of a token after another is a mixture of the bigram's and the
token's relative frequency and a uniform share.  The mixture weights depend on
how often the context was seen.  Expectation-maximisation learns them on
training documents whose own counts are deleted first, so the weights reflect
how well each estimate carries over to unseen texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm import lookup
from epipanel.llm.words import mix, split_words, text_of
from epipanel.session import new_run_dir

_END = np.uint64(0x2545F4914F6CDD1C)
_ONE = np.uint64(1)
TRAIN, TUNE, HELD_OUT = 0, 1, 2
#: Context buckets by powers of two; frequencies in the table for learning are kept in steps of a third of a power of two.
BUCKETS, STEPS = 40, 120


def _tokens(column) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts, an end after each, and where each text begins."""
    found, sizes = [], []
    for _, part in text_of(column).parts():
        hashes, offsets = split_words(part, fold_case=True)
        found.append(np.insert(hashes, offsets[1:], _END))
        sizes.append(np.diff(offsets) + 1)
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _keys(tokens: np.ndarray) -> np.ndarray:
    """A key for each token (even), then one for each token with the one before it (odd)."""
    before = np.concatenate([[_END], tokens[:-1]])
    return np.concatenate([tokens & ~_ONE, mix(mix(before) + tokens) | _ONE])


def _counts(table: pa.Table, answers: pa.Table):
    """For each token of the chunk: its count, its bigram's and its context's, as trained and in the deleted part."""
    tokens, offsets = _tokens(table["text"])
    _, place = np.unique(_keys(tokens), return_inverse=True)
    n = len(tokens)
    out = []
    for told in lookup.answers_of(answers):
        seen, pair = told[place[:n]], told[place[n:]]
        ends = seen[offsets[1] - 1]
        out.append((seen, pair, np.concatenate([[ends], seen[:-1]])))
    return offsets, out


def _step(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.clip(1 - 3 * np.log2(np.maximum(p, 1e-300)), 1, STEPS - 1), 0).astype(np.int64)


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.where(context > 0, 1 + np.log2(np.maximum(context, 1)), 0).astype(np.int64), BUCKETS - 1)


def learn_weights(cells: np.ndarray, counts: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of (bigram, token, uniform) by context bucket, from how often held-out tokens fell into each cell.

    A bucket without held-out tokens takes the weights learned over all of them.
    """
    bucket, pair, single = cells // STEPS ** 2, cells // STEPS % STEPS, cells % STEPS
    value = np.concatenate([[0.0], 2.0 ** (-(np.arange(1, STEPS) - 0.5) / 3)])
    p = np.stack([value[pair], value[single], np.full(len(cells), uniform)])

    def fit(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
        w = start
        for _ in range(rounds if rows.any() else 0):
            share = w[:, None] * p[:, rows]
            w = (share / share.sum(0) * counts[rows]).sum(1) / counts[rows].sum()
        return np.maximum(w, 1e-6) / np.maximum(w, 1e-6).sum()

    pooled = fit(np.ones(len(cells), bool), np.array([0.4, 0.5, 0.1]))
    return np.stack([fit(bucket == b, pooled) for b in range(BUCKETS)])


def score_texts(docs: DataFrame, held_out: Column, deleted: Column, run_dir: str, id_col: str = "doc_id",
                text_col: str = "text", chunk_bytes: int = 12 << 20) -> DataFrame:
    """Log10 probability of each text, lower-cased, under a model of the texts that are not ``held_out``.

    ``deleted`` marks the training texts on which the mixture weights are
    learned.  Returns one row per input row: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one token frequencies) and ``score``.
    A null or empty text is one end token.  A null flag counts as false.
    Merged counts are written below ``run_dir``.
    """
    role = F.when(F.coalesce(held_out, F.lit(False)), HELD_OUT).when(F.coalesce(deleted, F.lit(False)), TUNE).otherwise(TRAIN)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), role.alias("role"))
    total = lookup.text_bytes(texts, "text")
    chunked = lookup.deal(texts, total, "text", chunk_bytes, apart=F.col("role"))

    def keys(table: pa.Table):
        found, counts = np.unique(_keys(_tokens(table["text"])[0]), return_counts=True)
        kind = table["role"][0].as_py()
        return found, counts * (kind != HELD_OUT), counts * (kind == TUNE)

    def tally(found, counts, aside):
        token = found & _ONE == 0
        return [counts[token].sum(), (counts[token] > 0).sum(), aside[token].sum()]

    lookup.ask(chunked, keys, np.add, total_keys=total // 8, tally=tally).write.parquet(f"{run_dir}/counts")
    answers = docs.sparkSession.read.parquet(f"{run_dir}/counts")
    n, v, aside = (int(sum(x)) for x in zip(*(lookup.unpack(r.vals[0]) for r in answers.where("chunk is null").toLocalIterator()))) \
        if total or docs.take(1) else (0, 0, 0)
    answers = answers.where("chunk is not null")

    def histogram(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"cell": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        _, ((seen, pair, context), (own_seen, own_pair, own_context)) = _counts(table, told)
        seen, pair, context = seen - own_seen, pair - own_pair, context - own_context
        cell = (_bucket(context) * STEPS + _step(pair / np.maximum(context, 1))) * STEPS + _step(seen / max(1, n - aside))
        cell, count = np.unique(cell, return_counts=True)
        return pa.table({"cell": cell, "n": count})

    tuning = chunked.where(F.col("role") == TUNE).groupBy("chunk")
    cells = (tuning.cogroup(answers.where(F.col("chunk") % 8 == TUNE).groupBy("chunk"))
             .applyInArrow(histogram, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64), 1 / (v + 1))

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        offsets, ((seen, pair, context), _) = _counts(table, told)
        w = weights[_bucket(context)]
        p = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * seen / max(1, n) + w[:, 2] / (v + 1)
        each = lambda x: np.add.reduceat(x, offsets[:-1])
        return pa.table({
            "doc_id": table["doc_id"], "held_out": pa.array(table["role"].to_numpy() == HELD_OUT),
            "n_tokens": np.diff(offsets), "n_known": each((seen > 0).astype(np.int64)),
            "train_tokens": np.full(len(table), n, np.int64),
            "base_score": each(np.log10((seen + 1) / (n + v + 1))), "score": each(np.log10(p))})

    ids = dict(texts.dtypes)["doc_id"]
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"doc_id {ids}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from six in seven of them, chosen by a checksum of the id."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), held_out=part == 2, deleted=part == 3,
                       run_dir=new_run_dir(spark, "text_scores"))
