"""BPE encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest

from foldwise.llm import bpe, packing

# Invented texts with white space, scripts, marks and special tokens in odd places.
TEXTS = [
    None, "", " ", "  \n  ", " a  b\n\n c \t d", "aaaa aaaaaaa aaa", "<|endoftext|>x <|endoftext|><|endoftext|>",
    "it's I'LL we'd they've", "x　 y\x1cz \x1f\x85 \xa0", "日本語 😀😀 é é ﬁ", "1234 5,678!! --- ...",
    "y ΑΣ Σ İstanbul <|startoftext|>", "the same words again and again " * 3000, "the same words again and again " * 3000,
]


def documents(spark, texts=TEXTS):
    rows = [(None if i == 3 else i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int")


def library(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_encoding_equals_the_library_and_decodes_back(spark):
    name = "byte_bpe_50k.json"
    out = bpe.encode_decode(documents(spark), os.path.join(os.environ["TOKENIZER_DIR"], name)).collect()
    tokenizer = library(name)
    expected = sorted((tuple(tokenizer.encode(t or "", add_special_tokens=False).ids), t or "") for t in TEXTS)
    assert sorted((tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in out) == expected
    assert all(r.n_tokens == len(r.ids) // 4 for r in out)


def test_packing_places_every_token_once(spark):
    name = "word_bpe_49k.json"
    out = packing.pack(documents(spark), os.path.join(os.environ["TOKENIZER_DIR"], name)).toPandas()
    tokenizer = library(name)
    for i, text in enumerate(TEXTS):
        own = out[out.doc_id.isna()] if i == 3 else out[out.doc_id == i]
        own = own.sort_values("start")
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == expected
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert set(own.doc_tokens) == {len(expected)}
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= packing.SEQUENCE_TOKENS


@pytest.mark.parametrize("lengths", [[1], [4096], [4097, 1], [3000, 3000, 3000], [5, 5, 4090, 9000, 0 + 1] * 40])
def test_assignment_uses_the_fewest_sequences(lengths):
    places = packing.assign(lengths)
    assert sum(p[2] for p in places) == sum(lengths)
    assert len({p[3] for p in places}) == -(-sum(lengths) // packing.SEQUENCE_TOKENS)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(documents(spark).limit(0), path).count() == 0
