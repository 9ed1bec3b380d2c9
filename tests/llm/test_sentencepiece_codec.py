import os
import random
from array import array

import pytest
import sentencepiece

from epipanel.llm.sentencepiece_codec import Encoder, encode_decode


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def texts():
    rng = random.Random(3)
    odd = ["", " ", "  ", "   x", "a  b", "a" * 700, " " * 45 + "end" + " " * 18, "tab\tline\n\n  x", "<s> </s> <0x41>", "\u2581a \u2581", "é\u0301 日本語 😀 \x00",
           "x\u2581\u2581y ", "http://a.b/c?d=e&f", "--------====", "    if x:\n        return", " \u0627\u0644", "  日", "   \t  \n"]
    letters = ["the", "ing", " ", "  ", "é", "ou", "tion", "\n", "Q", "zz", "1", "00", ".", "|", "ß", "un", "in", "er", "漢", "-", "_"]
    return odd + ["".join(rng.choices(letters, k=rng.randrange(1, 40))) for _ in range(3000)]


def test_ids_equal_the_library(model):
    ours, library = Encoder(model, remembered=5_000), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts():
        assert array("I", ours.encode(text)).tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)


def test_whole_texts_of_a_table(spark, documents, model):
    rows = [(1, "Hello  world"), (1, "Hello  world"), (None, None), (2, ""), (3, "mot à mot " * 20_000)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = encode_decode(documents(rows), model).collect()
    for (i, text), r in zip(rows, sorted(got, key=lambda r: [x[0] for x in rows].index(r.doc_id))):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (r.doc_id, r.n_tokens, array("I", r.ids).tolist(), r.decoded) == (i, len(ids), ids, library.decode(ids))
    assert encode_decode(documents([]), model).count() == 0
