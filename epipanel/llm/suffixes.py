"""Suffix arrays by two-stage sorting, and removal of byte strings that occur more than once.

Strings that may be equal are first brought together.  The anchor of a window
is the least hash among its shorter byte runs, so equal windows have equal
anchors; a count-min sketch leaves out anchors that occur once.  Windows in a
row with one anchor form a piece.  The suffixes of all distinct pieces of an
anchor are sorted, and neighbours that agree far enough are repeats.

An anchor inside a passage that very many texts hold would gather a piece from
each of them.  The windows of such hot anchors are counted by their own hashes
instead, which spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm import lookup
from epipanel.llm.sketch import frequent_keys, repeated_keys
from epipanel.llm.words import Spans, byte_values, covered, mix, sliding_min, text_of, within

#: Stands between pieces; no UTF-8 text has this byte.
_BORDER = b"\xff"


def suffix_order(text: bytes, depth: int) -> list[int]:
    """Suffixes in the order of their first ``depth`` bytes at least.

    Only suffixes smaller than their successors are sorted directly.  A scan of
    the buckets from the smallest on then puts the suffix before each sorted
    one into its bucket, for those that are not smaller than their successors.
    """
    n = len(text)
    if not n:
        return []
    data = np.frombuffer(text, np.uint8)
    # A run of one byte is smaller than its successor if the byte after the run is larger; the end is smallest.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    run = np.searchsorted(change, np.arange(n))
    rises = np.append(data[1:][change[:-1]] > data[change[:-1]], False)
    smaller = rises[run]
    direct = np.flatnonzero(smaller).tolist()
    direct.sort(key=lambda i: text[i:i + depth])
    ends = np.cumsum(np.bincount(data, minlength=256))
    heads = np.concatenate([[0], ends[:-1]]).tolist()
    order = np.full(n, -1, np.int64)
    # In a bucket, suffixes smaller than their successors come last.
    firsts = data[direct] if direct else np.zeros(0, np.uint8)
    counts = np.bincount(firsts, minlength=256)
    place = np.arange(len(direct)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(ends - counts, counts)
    order[place] = direct
    out, induced = order.tolist(), (~smaller).tolist()
    out[heads[text[-1]]] = n - 1
    heads[text[-1]] += 1
    for i in out:
        if i > 0 and induced[i - 1]:
            c = text[i - 1]
            out[heads[c]] = i - 1
            heads[c] += 1
    return out


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows of ``length`` bytes also start elsewhere in the pieces."""
    text = _BORDER.join(pieces)
    order = np.array(suffix_order(text, length), np.int64)
    sizes = np.array([len(p) for p in pieces])
    begin = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    whole = np.zeros(len(text) + 1, np.int32)
    whole[begin] += 1
    whole[begin + sizes - length + 1] -= 1
    order = order[np.cumsum(whole)[order] > 0]
    # The common prefix of neighbours reaches the whole length where their spans are equal.
    spans = Spans(byte_values_of(text)).hash(order, order + length)
    same = spans[1:] == spans[:-1]
    found = np.zeros(len(text), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return [found[b:b + n - length + 1] for b, n in zip(begin, sizes)]


def byte_values_of(text: bytes) -> np.ndarray:
    return mix(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1))


def _anchors(part, length: int):
    """The hash of each short run, and the least one of each window."""
    spans, gram = Spans(byte_values(part)), length // 4
    short = spans.every(gram)
    return spans, short, sliding_min(short, length - gram + 1)


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                            chunk_bytes: int = 12 << 20, sort_bytes: int = 1 << 20, sample: int = 16) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes; a null text is empty.  Matches don't cross
    documents, may overlap and are judged on the input.  Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (binary, as a cut may fall inside a character).
    Equal rows are copies of each other, so both lose what they share.  One text
    in ``sample`` tells which anchors are hot; that changes the work, not the result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    total, width = lookup.text_bytes(texts, "text"), length - length // 4 + 1

    def occurrences(batch: pa.RecordBatch):
        for _, part in text_of(batch.column(0)).parts(1 << 20):
            starts = within(part.offsets, length)
            if len(starts):
                _, short, least = _anchors(part, length)
                valid = np.zeros(len(short) + width - 1, np.uint64)  # by start, after width - 1 places for earlier ones
                valid[starts + width - 1] = least[starts]
                yield short[~sliding_min(~valid, width)[:len(short)] == short]

    repeated = docs.sparkSession.sparkContext.broadcast(repeated_keys(texts.select("text"), occurrences, expected=total // 150))
    sampled = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0)
    hot = docs.sparkSession.sparkContext.broadcast(frequent_keys(sampled, occurrences))

    def pieces(table: pa.Table):
        """Runs of windows with one anchor that may be repeated: part, anchor, start, end and hash; then starts and hashes of hot windows."""
        for first, part in text_of(table["text"]).parts(1 << 20):
            starts = within(part.offsets, length)
            if len(starts):
                spans, _, least = _anchors(part, length)
                least = least[starts]
                head = np.flatnonzero((np.diff(least, prepend=~least[:1]) != 0) | (np.diff(starts, prepend=-2) != 1))
                last = starts[np.append(head[1:], len(starts)) - 1]
                use, many = repeated.value(least[head]), hot.value(least[head])
                single = starts[np.repeat(use & many, np.diff(np.append(head, len(starts))))]
                use &= ~many
                a, b = starts[head][use], last[use] + length
                # Least hashes are small; mixed, they spread over the shards.
                yield first, part, mix(least[head][use]), a, b, spans.hash(a, b), single, spans.hash(single, single + length)
            else:
                none = np.zeros(0, np.int64)
                yield first, part, none.astype(np.uint64), none, none, none.astype(np.uint64), none, none.astype(np.uint64)

    def windows(found):
        """The distinct hashes of hot windows, how often each occurs here, and where each shard begins among them."""
        names, count = np.unique(np.concatenate([x[7] for x in found] or [np.zeros(0, np.uint64)]), return_counts=True)
        return names, count, np.flatnonzero(np.diff((names >> np.uint64(64 - bits)).astype(np.int64), prepend=-1))

    def distinct(found):
        """The order of the pieces by anchor and content, where new ones begin in it, and each piece's place among those."""
        anchor, key = (np.concatenate([x[k] for x in found] or [np.zeros(0, np.uint64)]) for k in (2, 5))
        order = np.lexsort((key, anchor))
        new = np.ones(len(order), bool)
        new[1:] = (key[order][1:] != key[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        return anchor, order, np.flatnonzero(new), place

    bits = max(1, (total // (8 << 20)).bit_length())

    def request(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = list(pieces(table))
        anchor, order, new, _ = distinct(found)
        content = [part.data[a:b].tobytes() for _, part, _, starts, ends, *_ in found for a, b in zip(starts, ends)]
        counts = np.diff(np.append(new, len(order)))
        shard = (anchor[order[new]] >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        ends = [*cuts[1:], len(new)]
        asked = pa.table({
            "chunk": pa.array([key[0].as_py()] * len(cuts), pa.int64()), "shard": pa.array(shard[cuts], pa.int64()),
            "anchors": pa.array([anchor[order[new[a:b]]].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "counts": pa.array([lookup.pack(counts[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
            "pieces": pa.array([[content[i] for i in order[new[a:b]]] for a, b in zip(cuts, ends)], pa.list_(pa.binary()))})
        names, count, cuts = windows(found)
        ends = [*cuts[1:], len(names)]
        # Rows of hot windows have no pieces: their hashes say all.
        return pa.concat_tables([asked, pa.table({
            "chunk": pa.array([key[0].as_py()] * len(cuts), pa.int64()),
            "shard": pa.array((names[cuts] >> np.uint64(64 - bits)).astype(np.int64), pa.int64()),
            "anchors": pa.array([names[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "counts": pa.array([lookup.pack(np.minimum(count[a:b], 2)) for a, b in zip(cuts, ends)], pa.binary()),
            "pieces": pa.nulls(len(cuts), pa.list_(pa.binary()))})])

    def settle(table: pa.Table) -> pa.Table:
        single = pc.is_null(table["pieces"])
        told = [f(part) for f, part in ((count_windows, table.filter(single)), (sort_pieces, table.filter(pc.invert(single)))) if len(part)]
        return pa.concat_tables(told)

    def count_windows(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["anchors"]]
        names, place = np.unique(np.concatenate(asked), return_inverse=True)
        again = (np.bincount(place, np.concatenate([lookup.unpack(x.as_py()) for x in table["counts"]]), minlength=len(names)) > 1)[place]
        cuts = np.cumsum([0, *map(len, asked)])
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "hot": pa.array([True] * len(table)), "repeats": pa.array(
            [np.packbits(again[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def sort_pieces(table: pa.Table) -> pa.Table:
        asked = table["pieces"].to_pylist()
        anchors = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["anchors"]])
        counts = np.concatenate([lookup.unpack(x.as_py()) for x in table["counts"]])
        times: dict[tuple[int, bytes], int] = {}
        of_anchor: dict[int, list[bytes]] = {}
        names = list(zip(anchors.tolist(), (p for row in asked for p in row)))
        for name, n in zip(names, counts.tolist()):
            if name not in times:
                of_anchor.setdefault(name[0], []).append(name[1])
            times[name] = times.get(name, 0) + n
        told: dict[tuple[int, bytes], np.ndarray] = {}
        waiting: list[tuple[int, bytes]] = []

        def sort() -> None:
            if waiting:
                told.update(zip(waiting, repeated_starts([p for _, p in waiting], length)))
                waiting.clear()

        size = 0
        for anchor, group in of_anchor.items():
            # A piece that occurs twice is repeated as a whole; sorting matters only if another one is not.
            if any(times[anchor, p] == 1 for p in group):
                waiting += [(anchor, p) for p in group]
                size += sum(map(len, group))
                if size > sort_bytes:
                    sort()
                    size = 0
        sort()
        flags = [told[n] if times[n] == 1 else np.ones(len(n[1]) - length + 1, bool) for n in names]
        cuts = np.cumsum([0, *map(len, asked)])
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "hot": pa.array([False] * len(table)), "repeats": pa.array(
            [np.packbits(np.concatenate(flags[a:b])).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = list(pieces(table))
        anchor, order, new, place = distinct(found)
        sizes = np.concatenate([x[4] - x[3] - length + 1 for x in found] or [np.zeros(0, np.int64)])
        shard = (anchor[order[new]] >> np.uint64(64 - bits)).astype(np.int64)
        names, _, cuts = windows(found)
        n_names = dict(zip((names[cuts] >> np.uint64(64 - bits)).tolist(), np.diff([*cuts, len(names)]).tolist()))
        flags, single = [], []
        for row in answers.to_pylist():
            if row["hot"]:
                single.append((row["shard"], np.unpackbits(np.frombuffer(row["repeats"], np.uint8), count=n_names[row["shard"]])))
                continue
            mine = sizes[order[new[shard == row["shard"]]]]
            flags.append((row["shard"], np.unpackbits(np.frombuffer(row["repeats"], np.uint8), count=int(mine.sum()))))
        flat = np.concatenate([np.zeros(0, np.uint8), *(f for _, f in sorted(flags, key=lambda x: x[0]))]).astype(bool)
        again = np.concatenate([np.zeros(0, np.uint8), *(f for _, f in sorted(single, key=lambda x: x[0]))]).astype(bool)
        begin = np.concatenate([[0], np.cumsum(sizes[order[new]])])
        n_bytes, n_removed, n_spans, kept, k = [], [], [], [], 0
        for _, part, _, starts, _, _, alone, name in found:
            own = np.arange(k, k + len(starts))
            k += len(starts)
            n = sizes[own]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hit = flat[np.repeat(begin[place[own]], n) + step]
            gone = covered(len(part.data), np.concatenate([(np.repeat(starts, n) + step)[hit], alone[again[np.searchsorted(names, name)]]]), length)
            for i in range(len(part)):
                a, b = part.offsets[i], part.offsets[i + 1]
                cut = gone[a:b]
                n_bytes.append(int(b - a))
                n_removed.append(int(cut.sum()))
                n_spans.append(int((cut[1:] & ~cut[:-1]).sum() + (b > a and cut[0])))
                kept.append(part.data[a:b][~cut].tobytes() if n_removed[-1] else part.document(i))
        return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    chunked = lookup.deal(texts, total, "text", chunk_bytes)
    answers = (chunked.groupBy("chunk").applyInArrow(request, "chunk long, shard long, anchors binary, counts binary, pieces array<binary>")
               .groupBy("shard").applyInArrow(settle, "chunk long, shard long, hot boolean, repeats binary"))
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        clean, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its 400-byte strings that occur elsewhere, as counts and a digest of the bytes left."""
    cleaned = remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
