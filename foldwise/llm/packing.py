"""Pack token sequences of fixed length with balanced attention cost.

A piece of n tokens costs n + n**2 / length: the linear layers plus attention
inside the document. Within a group of documents the costliest piece goes first,
always to the cheapest sequence that still has room for all of it; pieces that
fit nowhere whole are cut to fill what is left.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from foldwise.llm.common import map_arrow, read_bytes, text_blocks

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
# Tokens packed together. A group leaves less than one sequence of padding.
GROUP_TOKENS = 1 << 22
# Words whose ids a task remembers.
CACHE_WORDS = 1_000_000


class WordTokenizer:
    """Encodes each distinct space-separated word once with the tokenizers library.

    Right for vocabularies whose pieces never cross white space.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {"": b""}
        self.marks = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one call, and cut the ids at the word borders."""
        whole = [w for w in words if w.isalpha()]
        other = [w for w in words if not w.isalpha()]
        mark, mark_id = next(iter(self.marks.items()), (None, -1))
        alone = [w for w in other if mark is None or any(m in w for m in self.marks)]
        other = list(set(other).difference(alone))
        for group, joint in ((whole, " "), (other, mark)):
            for i in range(0, len(group), 1000):
                part = group[i : i + 1000]
                ids = self._ids([joint.join(part)])[0]
                stops = np.flatnonzero(self.ends_word[ids]) + 1 if joint == " " else np.r_[np.flatnonzero(ids == mark_id), len(ids)]
                if len(stops) != len(part):  # a letter that becomes several when lower-cased
                    alone += part
                    continue
                raw, start = ids.tobytes(), 0
                for word, stop in zip(part, stops.tolist()):
                    self.known[word] = raw[4 * start : 4 * stop]
                    start = stop + (joint != " ")
        self.known.update(zip(alone, (ids.tobytes() for ids in self._ids(alone))))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, followed by the end mark."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known = {"": b""}
            new = set().union(*split).difference(self.known)
        self._learn(list(new))
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)) + end, dtype="<u4") for words in split]


@lru_cache(maxsize=2)
def _tokenizer(spec: bytes) -> WordTokenizer:
    return WordTokenizer(spec.decode())


def assign(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for documents of the given lengths: (document, start, length, sequence, offset).

    Uses as few sequences as the total allows. Every token lies in exactly one
    piece and each sequence is filled from offset 0 without gaps.
    """
    out, pieces, n_full = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // size
        for k in range(whole):
            out.append((doc, k * size, size, n_full, 0))
            n_full += 1
        if length % size:
            pieces.append((length % size, doc, whole * size))
    n = -(-sum(p[0] for p in pieces) // size)
    cost, room = np.zeros(n), np.full(n, size)
    for length, doc, start in sorted(pieces, key=lambda p: (-p[0], p[1])):
        while length:
            fits = room >= length
            if not fits.any():
                fits = room == room.max()
            at = int(np.argmin(np.where(fits, cost, np.inf)))
            taken = min(length, int(room[at]))
            out.append((doc, start, taken, n_full + at, size - int(room[at])))
            room[at] -= taken
            cost[at] += taken + taken * taken / size
            start, length = start + taken, length - taken
    return out


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize every document and pack all of them into training sequences.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit
    integers), ``doc_tokens`` (with the end mark), ``sequence_id`` and ``offset``
    in the sequence. A null or empty text is a document of the end mark alone.
    Tasks pack what they read, so nothing is shuffled and a retried task gives
    the same rows. Repeated rows are packed as often as they come.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches):
        tokenizer, base = _tokenizer(spec.value), TaskContext.get().partitionId() << 32
        ids, tokens, total, used = [], [], 0, 0

        def packed():
            places = assign([len(t) for t in tokens])
            doc, start, length, sequence, offset = zip(*places)
            parts = [tokens[d][s : s + n].tobytes() for d, s, n in zip(doc, start, length)]
            columns = [
                pa.array([ids[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(parts, pa.binary()),
                pa.array([len(tokens[d]) for d in doc], pa.int64()), pa.array([base + used + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=names), max(sequence) + 1

        for block in text_blocks(batches):
            for doc_id, found in zip(block.column("doc_id").to_pylist(), tokenizer.encode(block.column("text").to_pylist())):
                ids.append(doc_id)
                tokens.append(found)
                total += len(found)
                if total >= GROUP_TOKENS:
                    batch, n = packed()
                    yield batch
                    ids, tokens, total, used = [], [], 0, used + n
        if ids:
            yield packed()[0]

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
