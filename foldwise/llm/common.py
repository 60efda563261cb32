"""Helpers shared by the corpus operators: Arrow text blocks, word hashes, written tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import run_dir, ship_package

# Bytes of text that a task handles at once; some arrays take eight times as much.
BLOCK_BYTES = 4 << 20

# Bytes that separate words: space and the controls from tab to carriage return.
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor was lost.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_bytes(path: str) -> bytes:
    """Content of a local vocabulary file, to be broadcast to tasks."""
    with open(path, "rb") as f:
        return f.read()


def text_code() -> Column:
    """A hash that, together with ``doc_id``, names a row of a document table.

    Rows that repeat id and text share it, and so share every result.
    """
    return F.xxhash64("text")


def same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Join condition: equal in all the named columns; nulls are equal."""
    return reduce(and_, (left[n].eqNullSafe(right[n]) for n in names))


def map_arrow(df: DataFrame, func, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``limit`` bytes of text or one longer document."""
    for batch in batches:
        sizes = text_sizes(batch)
        start, total = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and total + size > limit:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)


def text_sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    return pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# An odd multiplier and its inverse modulo 2**64, for hashes of ranges from running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_POWERS.get(base, ())) < n:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS.get(base, np.zeros(0, np.uint64))[:n]


class Words:
    """Words of a block of texts as arrays, without a Python object per word.

    ``doc`` is the row of each word, ``start`` and ``end`` its byte range in
    ``data``, ``code`` a 64-bit hash of its bytes and ``first`` the number of
    words before each row (one more entry than rows).
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        low, high = int(bounds[0]), int(bounds[-1])
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[low:high] if raw is not None else np.zeros(0, np.uint8)
        table = np.arange(256, dtype=np.uint8)
        if lower:
            table[65:91] += 32
        inside = np.ones(256, dtype=bool)
        inside[list(SEPARATORS)] = False
        self.bounds = bounds - low
        self.data = table[data] if lower else data
        is_word = np.zeros(len(data) + 1, dtype=bool)
        is_word[:-1] = inside[data]
        starts = is_word.copy()
        starts[1:] &= ~is_word[:-1]
        cuts = self.bounds[:-1]
        starts[cuts] = is_word[cuts] & (self.bounds[1:] > cuts)
        self.start = np.flatnonzero(starts)
        stops = np.flatnonzero(~is_word)
        after = stops[np.searchsorted(stops, self.start)] if len(self.start) else self.start
        self.doc = np.searchsorted(self.bounds, self.start, side="right") - 1
        self.end = np.minimum(after, self.bounds[self.doc + 1])
        self.first = np.searchsorted(self.start, self.bounds)
        self.code = self._codes()

    def _codes(self) -> np.ndarray:
        letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        up = powers(BASE, len(self.data))
        np.cumsum(letters[self.data] * up, out=total[1:])
        down = powers(INVERSE, len(self.data) + 1)
        return mix((total[self.end] - total[self.start]) * down[self.start] + (self.end - self.start).astype(np.uint64))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and 64-bit hash of every run of ``size`` words inside one text."""
        return runs_of(self.code, self.first, size)


def runs_of(codes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``size`` codes that stay inside one row."""
    n = len(codes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * powers(BASE, n), out=total[1:])
    lengths = np.diff(first)
    left = np.repeat(first[1:], lengths) - np.arange(n)
    start = np.flatnonzero(left >= size)
    down = powers(INVERSE, n)
    return start, mix((total[start + size] - total[start]) * down[start])
