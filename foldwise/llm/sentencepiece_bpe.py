"""SentencePiece BPE encoding and decoding with a table of last tokens per prefix.

The encoding of a text ends in exactly one token at every prefix. That token is
found from left to right: an automaton lists the pieces that end at a position, and
the right one is the piece that can stand behind the last token of the prefix before
it. Two tokens can stand side by side if no merge across their border would have
come before the merges that made them. The ids are then read off backwards.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from foldwise.llm.common import map_arrow, text_blocks

# The character that stands for a space in pieces.
SPACE = "▁"
# Parts of a text that no piece reaches across: a run of spaces and what follows it.
PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WHOLE = re.compile(r"(?s).+")
# Most parts and token pairs that a worker remembers between blocks of text.
KEPT_PARTS = 1 << 18
KEPT_PAIRS = 1 << 20
NEVER = float("inf")


def read_pieces(path: str) -> dict:
    """Merge times of all text pieces of a model file, and its byte pieces.

    A piece made earlier has the smaller time; equal times go to the leftmost pair.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.normalize(" ﬁ  x ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
        raise ValueError(f"{path}: only models that leave texts as they are, but for a space in front, can be used")
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    times = {model.id_to_piece(i): (i, -model.get_score(i)) for i in plain}
    return {"times": times, "bytes": {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}}


class Pieces:
    """The pieces of a model, how each is merged, and which can stand side by side."""

    def __init__(self, times: dict[str, tuple[int, float]], bytes: dict[int, int]):
        self.times, self.byte_ids = times, bytes
        self.length = dict((i, len(piece)) for piece, (i, _) in times.items())
        self.raw = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in times.items()} | {i: b.to_bytes(1) for b, i in bytes.items()}
        self.parts = WHOLE if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in times) else PARTS
        # Symbols at the left and right edge of each piece while it was merged, with the
        # time at which each went into a larger one.
        self.left: dict[int, list[tuple[str, float]]] = {}
        self.right: dict[int, list[tuple[str, float]]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, (i, _) in times.items():
            if self._merge(piece, i):
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merge(self, piece: str, i: int) -> bool:
        """Merge the characters of a piece and note its edges; false if they don't become the piece."""
        symbols, left, right = list(piece), [], []
        while len(symbols) > 1:
            pairs = [(self.times[a + b][1], at) for at, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.times]
            if not pairs:
                return False
            time, at = min(pairs)
            if at == 0:
                left.append((symbols[0], time))
            if at == len(symbols) - 2:
                right.append((symbols[-1], time))
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        self.left[i], self.right[i] = [*left, (piece, NEVER)], [*right, (piece, NEVER)]
        return True

    def _fit(self, first: int, second: int) -> bool:
        """Whether the two tokens stay apart when their texts are merged together."""
        ours, theirs = self.right[first], self.left[second]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ours[i], theirs[j]
            made = self.times.get(a + b)
            # Of merges at the same time the leftmost comes first.
            if made and made[1] < a_ends and made[1] <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_part(self, part: str) -> bytes:
        """Ids of a part of a text as native 32-bit integers."""
        last = [-1] * (len(part) + 1)
        length, fits = self.length, self.fits
        for end, token in self.automaton.iter(part):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - length[token]]
            if before >= 0:
                pair = before, token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._fit(before, token)
                if not fit:
                    continue
            last[end] = token
        ids, at = [], len(part)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
                at -= length[last[at]]
            else:  # a character without a piece is written as its bytes
                at -= 1
                ids += [self.byte_ids[b] for b in reversed(part[at].encode())]
        return np.array(ids[::-1], dtype=np.int32).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; the parts seen before are looked up."""
        if not text:
            return b""
        parts, known = self.parts.findall(SPACE + text.replace(" ", SPACE)), self.known
        for part in parts:
            if part not in known:
                known[part] = self.encode_part(part)
        ids = b"".join(map(known.__getitem__, parts))
        if len(known) > KEPT_PARTS:
            known.clear()
        if len(self.fits) > KEPT_PAIRS:
            self.fits.clear()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, without the space put in front."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _pieces(raw: bytes) -> Pieces:
    import pickle

    return Pieces(**pickle.loads(raw))


def encode_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode the text of every document and decode the ids again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (array of int)
    and ``decoded``. A null text counts as empty and has no ids. Begin and end ids
    are not added. Other columns of ``docs`` are ignored; repeated rows stay repeated.
    """
    import pickle

    raw = docs.sparkSession.sparkContext.broadcast(pickle.dumps(read_pieces(model_path)))

    def run(batches):
        pieces = _pieces(raw.value)
        for block in text_blocks(batches):
            found = [np.frombuffer(pieces.encode(t), dtype=np.int32) for t in block.column("text").to_pylist()]
            sizes = np.array([len(x) for x in found], dtype=np.int64)
            ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.concatenate(found)))
            decoded = pa.array([pieces.decode(x) for x in found], pa.string())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sizes), ids, decoded], names=["doc_id", "n_tokens", "ids", "decoded"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, n_tokens long, ids array<int>, decoded string")
