"""Removal of word passages that an earlier document already has.

A first pass counts anchors in a count-min sketch.  The anchor of a window is
the least hash among its shorter word runs, so equal windows have equal
anchors, and an anchor's count is never below that of any window it stands
for.  About one word in thirteen begins a new anchor.  The second pass groups
the hashes of those windows only whose anchor is estimated to be repeated and
finds the smallest document id of each.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm import lookup
from epipanel.llm.sketch import repeated_keys
from epipanel.llm.words import Spans, covered, sliding_min, split_words, text_of, within

_NO_ID = np.iinfo(np.int64).max


def _windows(text, length: int):
    """Where each document's words begin, each whole window's start, and all anchors by start."""
    hashes, offsets = split_words(text)
    spans, run = Spans(hashes), length // 2
    return offsets, spans, within(offsets, length), sliding_min(spans.every(run), length - run + 1)


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                             chunk_bytes: int = 24 << 20) -> DataFrame:
    """Remove each word covered by ``length`` words that also start in a document with a smaller id.

    Windows are judged on the input, not on what is left.  Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one space.  A null text has no words.  A null id counts as
    larger than any other.  Rows that share an id never remove from each
    other.  Other columns are not read, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = lookup.text_bytes(texts, "text")

    def anchors(batch: pa.RecordBatch):
        for _, part in text_of(batch.column(0)).parts():
            _, _, starts, anchor = _windows(part, length)
            of = anchor[starts]
            if len(of):
                yield of[(np.diff(of, prepend=~of[:1]) != 0) | (np.diff(starts, prepend=-2) != 1)]

    repeated = docs.sparkSession.sparkContext.broadcast(repeated_keys(texts.select("text"), anchors, expected=total // 80))

    def candidates(table: pa.Table):
        """The starts and hashes of windows that may be repeated, by part of the chunk."""
        for first, part in text_of(table["text"]).parts():
            offsets, spans, starts, anchor = _windows(part, length)
            starts = starts[repeated.value(anchor[starts])]
            yield first, part, offsets, starts, spans.hash(starts, starts + length)

    def ids(table: pa.Table) -> np.ndarray:
        return pc.fill_null(table["doc_id"], _NO_ID).to_numpy()

    def keys(table: pa.Table):
        of, found, owners = ids(table), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, offsets, starts, hashes in candidates(table):
            found.append(hashes)
            owners.append(of[first + np.searchsorted(offsets, starts, "right") - 1])
        hashes, owners = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
        return hashes[order[new]], np.minimum.reduceat(owners[order], new) if len(new) else owners

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        of, told = ids(table), lookup.answers_of(answers)
        asked = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x[-1] for x in candidates(table))]))
        n_words, n_removed, kept = [], [], []
        for first, part, offsets, starts, hashes in candidates(table):
            owner = of[first + np.searchsorted(offsets, starts, "right") - 1]
            gone = starts[told[0][np.searchsorted(asked, hashes)] < owner] if len(starts) else starts
            keep = ~covered(int(offsets[-1]), gone, length)
            left = np.concatenate([[0], np.cumsum(keep)])[offsets]
            for i in range(len(part)):
                words, a, b = part.document(i).split(), offsets[i], offsets[i + 1]
                n_words.append(int(b - a))
                n_removed.append(int(b - a - left[i + 1] + left[i]))
                kept.append(b" ".join(itertools.compress(words, keep[a:b]) if n_removed[-1] else words))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    chunked = lookup.deal(texts, total, "text", chunk_bytes)
    answers = lookup.ask(chunked, keys, np.minimum, total_keys=total // 20)
    return (chunked.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(clean, "doc_id long, n_words long, n_removed long, kept string"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages of earlier ones, as counts and a digest of the words left."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
