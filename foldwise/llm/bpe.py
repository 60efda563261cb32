"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct text pieces of a block are laid out as one chain of symbols. An
index maps every mergeable pair to all its positions; ranks are taken in
ascending order, each merge rewrites all positions of its pair at once and
files the neighbouring pairs that it made under their own ranks.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.llm.common import map_arrow, read_bytes, text_blocks

# Bytes of text encoded together; the pieces of a block are held as Python strings.
ENCODE_BYTES = 12 << 20

# White space in the Unicode sense, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Coarse pieces: no merge crosses their borders, and each is cut further once.
COARSE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The published split pattern of the vocabulary.
FINE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def ascending(parts: list[np.ndarray]) -> np.ndarray:
    """All positions of the parts once, in order."""
    at = np.sort(np.concatenate(parts), kind="stable")
    return at[np.r_[True, at[1:] != at[:-1]]]


class Vocabulary:
    """Merge ranks, symbol ids and the bytes of every id of a tokenizer file."""

    def __init__(self, spec: dict):
        model, letters = spec["model"], byte_letters()
        ids = model["vocab"]
        self.size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.letters = np.zeros(256, dtype=np.int64)
        for c, b in letters.items():
            self.letters[b] = ids[c]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([ids[b] for _, b in pairs], dtype=np.int64)
        self.made = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where there is none."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        if not pieces:
            return []
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ends = np.cumsum(lengths + 1)
        symbol = np.full(int(ends[-1]) + 1, -1, dtype=np.int64)
        inside = np.ones(len(symbol), dtype=bool)
        inside[ends] = inside[0] = False
        symbol[inside] = self.letters[data]
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)
        after[-1] = len(symbol) - 1
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def file(at: np.ndarray) -> None:
            rank = self.ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, part in zip(rank[np.r_[0, cuts]].tolist(), np.split(at, cuts)):
                if r not in index:
                    heapq.heappush(active, r)
                index[r].append(part)

        file(np.flatnonzero(inside))
        while active:
            rank = heapq.heappop(active)
            at = ascending(index.pop(rank))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run of equal symbols every second pair is merged, from the left.
                joined = np.r_[False, after[at[:-1]] == at[1:]]
                heads = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - heads) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.made[rank], -1
            after[at] = after[gone]
            before[after[gone]] = at
            file(ascending([before[at], at]))
        keep = symbol >= 0
        ids = symbol[keep].astype("<u4")
        stops = np.cumsum(keep)[ends]
        raw, out, start = ids.tobytes(), [], 0
        for stop in (stops * 4).tolist():
            out.append(raw[start:stop])
            start = stop
        return out

    def decode(self, ids: bytes) -> str:
        """Text of the ids; bytes that are no text become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(raw: bytes) -> Vocabulary:
    return Vocabulary(json.loads(raw))


def _encode_texts(vocabulary: Vocabulary, texts: list[str | None]) -> list[bytes]:
    """Ids of each text; every distinct piece of the block is merged once."""
    marks = re.compile("|".join(map(re.escape, vocabulary.special))) if vocabulary.special else None
    special = {token: np.uint32(i).astype("<u4").tobytes() for token, i in vocabulary.special.items()}
    cut: list[list[tuple[list[str], bytes]]] = []
    distinct: set[str] = set()
    for text in texts:
        parts, start, text = [], 0, text or ""
        for m in marks.finditer(text) if marks else ():
            parts.append((COARSE.findall(text[start : m.start()]), special[m[0]]))
            start = m.end()
        parts.append((COARSE.findall(text[start:] if start else text), b""))
        cut.append(parts)
        for pieces, _ in parts:
            distinct.update(pieces)
    fine = {piece: FINE.findall(piece) for piece in distinct}
    words = list({w for ws in fine.values() for w in ws})
    ids = dict(zip(words, vocabulary.encode([w.encode() for w in words])))
    table = {piece: b"".join([ids[w] for w in ws]) for piece, ws in fine.items()}
    return [b"".join([b"".join(map(table.__getitem__, pieces)) + end for pieces, end in parts]) for parts in cut]


def encode_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode the text of every document and decode the ids again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (binary,
    little-endian unsigned 32-bit integers) and ``decoded``. A null text counts
    as empty and has no ids. Special tokens written out in a text become their
    own id. Other columns of ``docs`` are ignored; repeated rows stay repeated.
    """
    raw = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))

    def run(batches):
        vocabulary = _vocabulary(raw.value)
        for block in text_blocks(batches, ENCODE_BYTES):
            ids = _encode_texts(vocabulary, block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(vocabulary.decode, ids), pa.string())],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, ids binary, decoded string")


def digest(column: str) -> Column:
    """Lower-case hexadecimal SHA-256 of a text or binary column."""
    return F.sha2(F.col(column).cast(T.BinaryType()), 256)
