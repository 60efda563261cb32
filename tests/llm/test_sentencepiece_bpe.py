"""SentencePiece encoding and decoding against the library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import sentencepiece

from foldwise.llm import queries, sentencepiece_bpe
from tests.llm.test_tokens import TEXTS, documents


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library_and_decodes_back(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    out = sentencepiece_bpe.encode_decode(documents(spark), model_file()).collect()
    expected = sorted((library.encode(t or ""), t or "") for t in TEXTS)
    assert sorted((list(r.ids), r.decoded) for r in out) == expected
    assert all(r.n_tokens == len(r.ids) for r in out)


def test_random_texts_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    pieces = sentencepiece_bpe.Pieces(**sentencepiece_bpe.read_pieces(model_file()))
    draw = random.Random(6)
    letters = ["a", "e", "t", "h", "s", " ", "  ", "é", "日", "😀", "▁", "in", "1", "\n", "\x00", *draw.sample(list(pieces.times), 300)]
    for _ in range(5000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 40)))
        ids = np.frombuffer(pieces.encode(text), dtype=np.int32)
        assert ids.tolist() == library.encode(text), text
        assert pieces.decode(ids) == library.decode(ids.tolist())


def test_query_digests(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = sorted((len(library.encode(t or "")), sha(",".join(map(str, library.encode(t or "")))), sha(t or "")) for t in TEXTS)
    assert sorted(tuple(r)[1:] for r in queries.documents_in_pieces(spark, str(tmp_path)).collect()) == expected
    assert sentencepiece_bpe.encode_decode(documents(spark).limit(0), model_file()).count() == 0
