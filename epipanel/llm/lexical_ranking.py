"""Ranked lexical search over a written inverted index, pruned by Block-Max MaxScore.

The index has a row for each term of each shard of documents.  Its postings lie
in compressed blocks, whose heads tell how much the block can add to a score.
A query's lists are split by what they can add at most: only documents in the
essential lists can reach the best ones found so far.  For such a document the
other lists are tried in falling order, and the block heads reject most before
a block is opened.  The best of every shard are merged.  All scores are
integers, so results don't depend on how documents are dealt into shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm import lookup
from epipanel.llm.words import split_words, text_of
from epipanel.session import new_run_dir

#: Postings in a block, and the columns of its head.
BLOCK = 128
FIRST, LAST, COUNT, TF, LEAST, GAP_BYTES, TF_BYTES = range(7)
#: Bytes that separate terms: all of ASCII but digits and letters.
_BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start`` and have ``size`` places."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By part of the column: distinct (document, term) pairs with their counts, and each document's number of terms."""
    for first, part in text_of(column).parts():
        term, at = split_words(part, fold_case=True, between=_BETWEEN)
        size = np.diff(at)
        doc = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((term, doc))
        term, doc = term[order], doc[order]
        new = np.flatnonzero(np.concatenate([np.ones(min(1, len(term)), bool), (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])]))
        yield first + doc[new], term[new], np.diff(np.append(new, len(term))), size


def _bytes_for(values: np.ndarray) -> np.ndarray:
    return sum((values >= 1 << 8 * k).astype(np.int64) for k in range(4))


def _columns(gap_bytes: np.ndarray, tf_bytes: np.ndarray) -> np.ndarray:
    """Which of eight bytes, four for the gap and four for the count, each posting keeps."""
    place = np.arange(4)
    return np.concatenate([place < gap_bytes[:, None], place < tf_bytes[:, None]], axis=1)


def _binaries(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _encode(term: np.ndarray, doc: np.ndarray, tf: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """The distinct terms, and for each the heads of its blocks and their postings; input is sorted by term and document."""
    start = np.flatnonzero(np.diff(term, prepend=~term[:1]))
    place = np.arange(len(term)) - np.repeat(start, np.diff(np.append(start, len(term))))
    cut = np.flatnonzero(place % BLOCK == 0)
    count = np.diff(np.append(cut, len(term)))
    gap = np.diff(doc, prepend=0)
    gap[cut] = 0
    heads = np.zeros((len(cut), 7), np.int32)
    heads[:, FIRST], heads[:, LAST], heads[:, COUNT] = doc[cut], doc[cut + count - 1], count
    heads[:, TF], heads[:, LEAST] = np.maximum.reduceat(tf, cut), np.minimum.reduceat(size[doc], cut)
    heads[:, GAP_BYTES], heads[:, TF_BYTES] = _bytes_for(np.maximum.reduceat(gap, cut)), _bytes_for(heads[:, TF] - 1)
    kept = _columns(np.repeat(heads[:, GAP_BYTES], count), np.repeat(heads[:, TF_BYTES], count))
    raw = np.stack([gap, tf - 1], axis=1).astype("<u4").view(np.uint8)[kept]
    blocks = np.append(np.searchsorted(cut, start), len(cut))
    ends = np.concatenate([[0], np.cumsum(count * (heads[:, GAP_BYTES] + heads[:, TF_BYTES]))])
    return term[start], _binaries(heads.view(np.uint8).ravel(), blocks * heads.strides[0]), _binaries(raw, ends[blocks])


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", shard_postings: int = 1_000_000) -> None:
    """Write the index of whole texts: terms are runs of digits, letters and non-ASCII characters, A to Z lower-cased.

    Every shard has a row for each term (``df``, ``heads``, ``postings``) and one
    without a term for its documents: their ids in order, null last, and lengths.
    No text is shuffled.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, ids, n_docs, task, done = [], 0, [], 0, TaskContext.get().partitionId(), 0

        def shard() -> pa.RecordBatch:
            names = pa.concat_arrays(ids)
            order = pc.sort_indices(names).to_numpy()
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            doc, term, tf = (np.concatenate([h[k] for h in held]) for k in range(3))
            size, doc = np.concatenate([h[3] for h in held])[order], number[doc]
            by = np.lexsort((doc, term))
            found, heads, postings = _encode(term[by], doc[by], tf[by], size)
            df = np.diff(np.append(np.flatnonzero(np.diff(term[by], prepend=~term[by][:1])), len(by)))
            empty, n = pa.nulls(len(found), pa.list_(names.type)), len(found) + 1
            return pa.record_batch({
                "shard": pa.array(np.full(n, (task << 32) + done)), "term": pa.concat_arrays([pa.array(found.view(np.int64)), pa.nulls(1, pa.int64())]),
                "df": pa.array(np.append(df, (size > 0).sum())), "length": pa.array(np.append(np.zeros(n - 1, np.int64), size.sum())),
                "heads": pa.concat_arrays([heads, pa.nulls(1, pa.binary())]),
                "postings": pa.concat_arrays([postings, pa.array([size.astype("<i4").tobytes()], pa.binary())]),
                "ids": pa.concat_arrays([empty, pa.ListArray.from_arrays([0, len(names)], names.take(pa.array(order)))])})

        for batch in batches:
            first = n_docs
            ids.append(batch.column("doc_id"))
            n_docs += batch.num_rows
            for doc, term, tf, size in _terms(batch.column("text")):
                held.append((first + doc, term, tf, size))
                rows += len(doc)
            if rows >= shard_postings:
                yield shard()
                held, rows, ids, n_docs, done = [], 0, [], 0, done + 1
        if n_docs:
            yield shard()

    texts.mapInArrow(index, "shard long, term long, df long, length long, heads binary, postings binary, ids array<" + kind + ">").write.parquet(path)


class Shard:
    """The lists of some terms in one shard, for a corpus of ``n`` documents with ``length`` terms."""

    def __init__(self, terms: np.ndarray, heads: list[bytes], postings: list[bytes], sizes: np.ndarray, n: int, length: int):
        order = np.argsort(terms)
        self.terms, self.sizes, self.n, self.length = terms[order], sizes.astype(np.int64), n, length
        own = [np.frombuffer(heads[i], np.int32).reshape(-1, 7) for i in order]
        self.blocks = np.array([len(h) for h in own], np.int64)
        self.start = np.cumsum(self.blocks) - self.blocks
        self.heads = np.concatenate([np.zeros((0, 7), np.int32), *own]).astype(np.int64)
        self.data = np.frombuffer(b"".join(postings[i] for i in order), np.uint8)
        stored = self.heads[:, COUNT] * (self.heads[:, GAP_BYTES] + self.heads[:, TF_BYTES])
        self.at, self.stored = np.cumsum(stored) - stored, stored
        self.most = self.worth(self.heads[:, TF], self.heads[:, LEAST])
        self.reach = np.maximum.reduceat(self.most, self.start) if len(own) else np.zeros(0, np.int64)

    def worth(self, tf: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a term adds for its weight, in whole numbers; grows with ``tf`` and falls with ``size``."""
        m = 10 + 90 * size * self.n // self.length
        return 1_000_000_000 * tf // (1000 * tf + 8 * m)

    def open(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each posting in these blocks: its block's place among them, its document and its worth."""
        head = self.heads[blocks]
        count = head[:, COUNT]
        place = np.repeat(np.arange(len(blocks)), count)
        kept = _columns(head[place, GAP_BYTES], head[place, TF_BYTES])
        raw = np.zeros((len(place), 8), np.uint8)
        raw[kept] = self.data[_ranges(self.at[blocks], self.stored[blocks])]
        gap, tf = raw.view("<u4").astype(np.int64).T
        total = np.cumsum(gap)
        doc = total + (head[:, FIRST] - total[np.cumsum(count) - count])[place]
        return place, doc, self.worth(tf + 1, self.sizes[doc])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score above 0, and their scores; the earlier document goes first on a tie."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        held = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, weight = at[held], weights[held]
        order = np.argsort(weight * self.reach[at], kind="stable")
        at, weight = at[order], weight[order]
        reach = np.cumsum(weight * self.reach[at])
        docs, scores, least, low, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 0, 512
        while low < len(self.sizes):
            high, essential = min(low + step, len(self.sizes)), int(np.searchsorted(reach, least, "right"))
            if essential == len(at):
                break
            blocks = _ranges(self.start[at[essential:]], self.blocks[at[essential:]])
            of = np.repeat(weight[essential:], self.blocks[at[essential:]])
            here = (self.heads[blocks, LAST] >= low) & (self.heads[blocks, FIRST] < high)
            place, doc, worth = self.open(blocks[here])
            inside = (doc >= low) & (doc < high)
            # Sums stay below 2**53, where doubles are exact.
            total = np.bincount(doc[inside] - low, (worth * of[here][place])[inside], minlength=high - low).astype(np.int64)
            found = np.flatnonzero(total)
            score, found = total[found], found + low
            for i in range(essential - 1, -1, -1):
                first, n = self.start[at[i]], self.blocks[at[i]]
                block = first + np.searchsorted(self.heads[first:first + n, LAST], found)
                near = np.minimum(block, first + n - 1)
                holds = (block < first + n) & (self.heads[near, FIRST] <= found)
                able = score + np.where(holds, weight[i] * self.most[near], 0) + (reach[i - 1] if i else 0) > least
                found, score, near, holds = found[able], score[able], near[able], holds[able]
                if not len(found):
                    break
                if holds.any():
                    _, doc, worth = self.open(np.unique(near[holds]))
                    spot = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                    score = score + np.where(doc[spot] == found, weight[i] * worth[spot], 0)
            better = score > least
            docs, scores = np.concatenate([docs, found[better]]), np.concatenate([scores, score[better]])
            chosen = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[chosen], scores[chosen]
            least = int(scores[-1]) if len(scores) == k else 0
            low, step = high, min(2 * step, 1 << 14)
        return docs, scores


def search(index: DataFrame, queries: DataFrame, run_dir: str, k: int = 10, id_col: str = "item_id", text_col: str = "text",
           query_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``queries``, from an index of ``write_index``.

    Returns ``query_id``, ``rank``, ``doc_id`` and ``score``.  Equal scores rank
    by document id, null last.  Each query row gets its own ranks, repeated rows
    too; null or blank texts find nothing.  Queries are taken in blocks of about
    ``query_bytes``, which all read the same index.  Results go below ``run_dir``.
    """
    spark = index.sparkSession
    shards = index.where("term is null")
    n, length = (int(x or 0) for x in shards.agg(F.sum("df"), F.sum("length")).first())
    kind = dict(index.dtypes)["ids"].removeprefix("array<")[:-1]
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(text_col).alias("text"))
    blocks = max(1, -(-lookup.text_bytes(asked, "text") // query_bytes))
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == number).toArrow().combine_chunks()
        parts = [(doc, term) for doc, term, _, _ in _terms(rows["text"])]
        doc, term = (np.concatenate([np.zeros(0, t), *(p[i] for p in parts)]) for i, t in enumerate((np.int64, np.uint64)))
        wanted = spark.createDataFrame(pa.table({"term": np.unique(term).view(np.int64)}))
        lists = index.join(F.broadcast(wanted), "term", "left_semi")
        known = lists.groupBy("term").agg(F.sum("df").alias("df")).toArrow().sort_by("term")
        names, df = known["term"].to_numpy(), known["df"].to_numpy()
        weight = np.floor(1000 * np.log((2 * n + 2) / (2 * df + 1))).astype(np.int64)
        place = np.searchsorted(names, term.view(np.int64))
        held = np.isin(term.view(np.int64), names)
        cuts = np.searchsorted(doc[held], np.arange(len(rows) + 1))
        sent = spark.sparkContext.broadcast((rows["query_id"], names.view(np.uint64), weight, place[held], cuts))

        def find(table: pa.Table) -> pa.Table:
            query_ids, names, weight, place, cuts = sent.value
            is_term = pc.is_valid(table["term"])
            own, docs = table.filter(is_term), table.filter(pc.invert(is_term))
            shard = Shard(own["term"].to_numpy().view(np.uint64), own["heads"].to_pylist(), own["postings"].to_pylist(),
                          np.frombuffer(docs["postings"][0].as_py(), "<i4"), n, length)
            found = [shard.best(names[place[a:b]], weight[place[a:b]], k) for a, b in zip(cuts, cuts[1:])]
            of = np.repeat(np.arange(len(found)), [len(d) for d, _ in found])
            doc, score = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
            return pa.table({"query": of, "query_id": query_ids.take(pa.array(of)), "doc_id": docs["ids"].combine_chunks().flatten().take(pa.array(doc)), "score": score})

        columns = f"query long, query_id {dict(asked.dtypes)['query_id']}, doc_id {kind}, score long"
        lists.union(shards.select(lists.columns)).groupBy("shard").applyInArrow(find, columns).write.parquet(f"{run_dir}/block={number}")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (spark.read.parquet(run_dir).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    folder = new_run_dir(spark, "documents_for_benchmark_items")
    write_index(spark.read.parquet(f"{tables_dir}/documents.parquet"), f"{folder}/index")
    found = search(spark.read.parquet(f"{folder}/index"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), f"{folder}/found")
    return found.withColumnRenamed("query_id", "item_id")
