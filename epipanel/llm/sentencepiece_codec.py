"""Exact SentencePiece BPE encoding in one pass over each word, and decoding.

Every prefix of a word has exactly one encoding, so it is enough to store the
last token of each prefix.  An automaton lists the pieces that end at a
position; the right one is that which may stand next to the last token of the
prefix before it.  Walking back from the end of the word gives the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

_SPACE = "\u2581"
_UNIT = re.compile(f"[^{_SPACE}\n\t]+|{_SPACE}[^{_SPACE}\n\t]*|[\n\t]")


class Encoder:
    """Encodes texts as the SentencePiece library does with the given BPE model.

    The model must leave texts as they are but for the space mark, keep spaces
    at the start of pieces, and have a piece for each byte.
    """

    def __init__(self, model: bytes, remembered: int = 1_000_000):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or trainer.treat_whitespace_as_suffix
                or any(p.type == p.USER_DEFINED or _SPACE in p.piece.lstrip(_SPACE) for p in proto.pieces)):
            raise ValueError("only plain byte-fallback BPE models with spaces at the start of pieces are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == p.NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == p.NORMAL}
        self.byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == p.BYTE}
        self.begin, self.end = (array("I", [next(i for i, p in enumerate(proto.pieces) if p.piece == s)]).tobytes()
                                for s in (trainer.bos_piece, trainer.eos_piece))
        self.automaton = ahocorasick.Automaton()
        self.names = [p.piece for p in proto.pieces]
        self.sizes = [len(p) for p in self.names]
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def merge(self, text: str) -> list[str]:
        """The pieces of a text by merging the best neighbours first, as the encoding is defined."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (both := parts[i] + parts[after[i]]) in self.scores:
                heapq.heappush(queue, (-self.scores[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            if not parts[i] or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = both, "", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces may stand next to each other: their joined text encodes to just them."""
        a, b = self.names[left], self.names[right]
        if len(self.fits) >= self.remembered:
            self.fits.clear()
        found = self.fits[left << 32 | right] = self.merge(a + b) == [a, b]
        return found

    def unit(self, word: str) -> bytes:
        """The ids of a word, from the one last piece that each of its prefixes has."""
        last, fits = [-1] * (len(word) + 1), self.fits
        for at, (piece, size) in self.automaton.iter(word):
            at += 1
            if last[at] < 0:
                left = last[at - size]  # negative at the start and after a character without a piece: anything may follow
                if left < 0 or (fits[pair] if (pair := left << 32 | piece) in fits else self.compatible(left, piece)):
                    last[at] = piece
        ids, end, sizes = [], len(word), self.sizes
        while end:
            piece = last[end]
            if piece < 0:
                ids.extend(self.byte[b] for b in reversed(word[end - 1].encode()))
                end -= 1
            else:
                ids.append(piece)
                end -= sizes[piece]
        ids.reverse()
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids, begin and end included, as unsigned 32-bit integers in native order."""
        known, out = self.known, [self.begin]
        if text:
            marked = _SPACE + text.replace(" ", _SPACE)
            # Runs of spaces have pieces of equal rank, for which neighbours alone don't settle the encoding.
            for k, run in enumerate(re.split(f"({_SPACE}{{2,}}[^{_SPACE}\n\t]*)", marked) if _SPACE * 2 in marked else [marked]):
                if k % 2:
                    out.append(self.spaced(run))
                    continue
                units, size = _UNIT.findall(run), len(out)
                try:
                    out.extend(map(known.__getitem__, units))
                except KeyError:
                    del out[size:]
                    out.append(b"".join(map(self.remember, units)))
        out.append(self.end)
        return b"".join(out)

    def remember(self, unit: str) -> bytes:
        found = self.known.get(unit)
        if found is None:
            found = self.unit(unit)
            if len(self.known) >= self.remembered:
                self.known.clear()
            if len(unit) < 64:
                self.known[unit] = found
        return found

    def spaced(self, run: str) -> bytes:
        """Several spaces, then a word: the last space goes with the word only if the word takes it."""
        ids = array("I")
        for piece in self.merge(run):
            ids.extend([self.ids[piece]] if piece in self.ids else [self.byte[b] for b in piece.encode()])
        return ids.tobytes()


_loaded: dict[str, tuple] = {}


def encode_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each whole text under a SentencePiece BPE model, and the text that they decode to.

    Returns one row per input row: ``doc_id``, ``ids`` (little-endian unsigned
    32-bit integers, begin and end included), ``n_tokens`` and ``decoded``.  A
    null text counts as empty and has the begin and end ids only.
    """
    name = hashlib.sha256(model).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _loaded:
            _loaded[name] = Encoder(shared.value), sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        encoder, library = _loaded[name]
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary()), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "decoded": pa.array([library.decode(array("I", i).tolist()) for i in ids], pa.string())})

    return texts.mapInArrow(code, f"doc_id {dict(texts.dtypes)['doc_id']}, ids binary, n_tokens long, decoded string")


def standard_model() -> bytes:
    """The model file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def token_counts(docs: DataFrame) -> DataFrame:
    """Each document's token ids and their number."""
    return encode_decode(docs, standard_model()).select("doc_id", "ids", "n_tokens")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    coded = encode_decode(spark.read.parquet(f"{tables_dir}/documents.parquet"), standard_model())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
