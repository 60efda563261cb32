"""Language identification with a bidirectional recurrent network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm import gru
from foldwise.llm.common import map_arrow, text_blocks

# The network learns from this many documents of each language, about, and from
# this many windows of so many bytes in each.
SAMPLE_DOCS = 400
WINDOWS = 4
WINDOW_BYTES = 64
# Texts are read in stretches of this many bytes, each from a fresh state.
STRETCH = 256
SEQUENCES = 4096
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, that learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, sample: int = SAMPLE_DOCS) -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages and network weights, learnt from ``text`` and ``lang`` of a bounded sample.

    The sample is drawn by a hash of the text, so it doesn't depend on the order
    of rows; about ``sample`` distinct texts of each language are taken, however
    many copies the table holds.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    code = F.xxhash64("text")
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count_distinct(code).alias("n")).collect()}
    names = sorted(counts)
    if not names:
        return [], {}
    share = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, sample / counts[name]))))
    place = lambda i: F.pmod(F.xxhash64("text", i), F.length("text")).cast("int") + 1
    windows = F.transform(F.sequence(F.lit(1), F.lit(WINDOWS)), lambda i: F.substring("text", place(i), F.lit(WINDOW_BYTES)))
    drawn = usable.where(F.pmod(code, F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30))
    texts = drawn.select("lang", code.alias("code"), windows.alias("windows")).distinct()
    rows = sorted(tuple(r) for r in texts.select("lang", F.explode("windows")).collect())
    data = np.full((WINDOW_BYTES, len(rows)), ord(" "), np.uint8)
    for i, (_, text) in enumerate(rows):
        own = np.frombuffer(text.encode()[:WINDOW_BYTES], np.uint8)
        data[: len(own), i] = own
    # Every language has the same weight in training.
    labels = np.array([names.index(name) for name, _ in rows])
    rng = np.random.default_rng(1)
    even = np.concatenate([rng.choice(np.flatnonzero(labels == k), WINDOWS * sample) for k in np.unique(labels)])
    return names, gru.train(data[:, even], labels[even], len(names))


def _probabilities(weights: dict[str, np.ndarray], texts: pa.Array) -> np.ndarray:
    """Mean label probabilities over all bytes of each text: (texts, labels)."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    sizes = np.diff(bounds)
    pieces = -(-sizes // STRETCH)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = bounds[doc] + nth * STRETCH
    length = np.minimum(STRETCH, bounds[doc + 1] - start)
    order = np.argsort(-length, kind="stable")
    total = np.zeros((len(sizes), len(weights["bias"])))
    for i in range(0, len(order), SEQUENCES):
        rows = order[i : i + SEQUENCES]
        steps = np.arange(length[rows[0]])
        running = (length[rows][None, :] > steps[:, None]).sum(axis=1)
        block = data[np.minimum(start[rows][None, :] + steps[:, None], len(data) - 1)]
        np.add.at(total, doc[rows], gru.pooled(weights, block, running).T)
    return total / np.maximum(sizes, 1)[:, None]


def identify(docs: DataFrame, model: tuple[list[str], dict[str, np.ndarray]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its mean probability over the whole text.

    All rows and columns stay. A text that is null or has no letter is ``und``
    with score 0; so is every text if there was no language to learn.
    """
    names, weights = model
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    kind = docs.select(*columns).schema
    shared = docs.sparkSession.sparkContext.broadcast((names, weights))

    def run(batches):
        names, weights = shared.value
        for block in text_blocks(batches):
            readable = block.column("__letters").to_numpy(zero_copy_only=False)
            predicted, score = np.full(len(readable), UNKNOWN, dtype=object), np.zeros(len(readable))
            if names and readable.any():
                p = _probabilities(weights, block.column("text").filter(pa.array(readable)))
                predicted[readable], score[readable] = np.array(names, dtype=object)[p.argmax(axis=1)], np.minimum(p.max(axis=1), 1.0)
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in columns), pa.array(predicted, pa.string()), pa.array(score)], names=[*columns, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("__letters")
    return map_arrow(docs.select(*columns, letters), run, kind.add("lang_pred", "string").add("score", "double"))
