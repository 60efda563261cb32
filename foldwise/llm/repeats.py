"""Remove word sequences that earlier documents hold, with partitioned suffix trees.

A suffix tree over all documents is cut into subtrees. What places a suffix in a
subtree is a landmark in its first words: the run of words with the smallest hash
there. Neighbouring suffixes mostly share their landmark, so they travel together
as one stretch of text, and a suffix that occurs twice has the same landmark both
times. Landmarks of a single document need no tree. Subtrees are grouped to fit in
memory; one too large for that is split by longer prefixes, in the end the whole
window.

A subtree is refined from its root by doubling the depth, dropping suffixes that
have become unique. The nodes left at the depth of a window are the repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import BASE, INVERSE, Words, map_arrow, mix, powers, runs_of, text_blocks, text_code, written
from foldwise.session import ship_package

WINDOW = 50
# Words of a landmark.
LANDMARK = 10
# Stretches compared in one task, and the most of one landmark that may be among them.
GROUP = 40_000
LARGEST = 10_000


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def stretches(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one landmark: ``doc_id``, ``code``, ``mark``, ``words`` (a hash), ``start``, ``windows``."""

    def run(batches):
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            n = len(words.code)
            left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
            at = np.flatnonzero(left >= window)
            if not len(at):
                continue
            size = min(LANDMARK, window)
            total = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(words.code * powers(BASE, n), out=total[1:])
            down = powers(INVERSE, n + 1)
            runs = mix((total[size:] - total[:-size]) * down[: n + 1 - size])
            mark = _least(runs, window - size + 1)[at]
            new = np.r_[True, (mark[1:] != mark[:-1]) | (at[1:] != at[:-1] + 1)]
            first = np.flatnonzero(new)
            count = np.diff(np.r_[first, len(at)])
            start, end = at[first], at[first] + count + window - 1
            content = mix((total[end] - total[start]) * down[start] + count.astype(np.uint64))
            doc = words.doc[start]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(doc)), block.column("code").take(pa.array(doc)), pa.array(mark[first].view(np.int64)), pa.array(content.view(np.int64)), pa.array((start - words.first[doc]).astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["doc_id", "code", "mark", "words", "start", "windows"],
            )

    texts = docs.where("doc_id is not null").select("doc_id", text_code().alias("code"), "text")
    return map_arrow(texts, run, "doc_id long, code long, mark long, words long, start int, windows int")


def _contents(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The word hashes of stretches; those of large subtrees window by window, named by ``prefix``."""
    places = wanted.groupBy(F.col("one.doc_id").alias("of_id"), F.col("one.code").alias("of_code")).agg(F.collect_list(F.struct("mark", "words", "first", "one.start", "one.windows", "large")).alias("places"))
    places = written(places, "repeats")
    texts = docs.select("doc_id", text_code().alias("code"), "text")
    joined = texts.join(places, (texts["doc_id"] == places["of_id"]) & (texts["code"] == places["of_code"])).select("text", "places")

    def run(batches):
        for block in text_blocks(batches):
            words = Words(block.column("text"))
            out = []
            for first, places in zip(words.first.tolist(), block.column("places").to_pylist()):
                for p in places:
                    begin = first + p["start"]
                    codes = words.code[begin : begin + p["windows"] + window - 1]
                    row = (p["mark"], p["words"], p["first"])
                    if p["large"]:
                        prefixes = runs_of(codes, np.array([0, len(codes)]), window)[1].view(np.int64).tolist()
                        out += [(*row, i, prefix, None) for i, prefix in enumerate(prefixes)]
                    else:
                        out.append((*row, 0, None, codes.tobytes()))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["mark", "words", "first", "offset", "prefix", "codes"])

    return map_arrow(joined, run, "mark long, words long, first long, offset int, prefix long, codes binary").dropDuplicates(["mark", "words", "offset"])


def repeated_suffixes(codes: list[np.ndarray], owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and offset of the windows that also start in a stretch of a smaller owner."""
    lengths = np.array([len(c) for c in codes])
    stretch = np.repeat(np.arange(len(codes)), lengths)
    offset = np.arange(len(stretch)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    node = np.unique(np.concatenate(codes), return_inverse=True)[1]
    at = np.flatnonzero(offset <= lengths[stretch] - window)
    depth = 1
    while True:
        # Suffixes that share a node with no other can't be repeats.
        at = at[np.bincount(node[at])[node[at]] > 1]
        if depth == window or not len(at):
            break
        step = min(depth, window - depth)
        pair = node.astype(np.int64) * (int(node.max()) + 1)
        pair[:-step] += node[step:]
        node = np.unique(pair, return_inverse=True)[1]
        depth += step
    low = np.full(int(node.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, node[at], owner[stretch[at]])
    at = at[low[node[at]] < owner[stretch[at]]]
    return stretch[at], offset[at]


def _subtrees(window: int):
    def run(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(c.as_buffer(), dtype=np.uint64) for c in table.column("codes")]
        row, offset = repeated_suffixes(codes, table.column("first").to_numpy(), window)
        found = table.select(["mark", "words"]).take(pa.array(row))
        return found.append_column("offset", pa.array(offset.astype(np.int32)))

    return run


def covered_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that also start in a document of smaller id: ``doc_id``, ``code``, ``runs`` of (start, windows)."""
    spark = docs.sparkSession
    ship_package(spark)
    found = written(stretches(docs, window), "repeats")
    marks = found.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("mark")
    found = written(found.join(written(marks, "repeats"), "mark"), "repeats")
    # Equal stretches are compared once, for the first document that holds them.
    distinct = written(found.groupBy("mark", "words").agg(F.min("doc_id").alias("first"), F.min(F.struct("doc_id", "code", "start", "windows")).alias("one")), "repeats")
    sizes = written(distinct.groupBy("mark").count().where("count > 1"), "repeats")
    contents = written(_contents(docs, distinct.join(sizes, "mark").withColumn("large", F.col("count") > LARGEST), window), "repeats")
    small, large = contents.where("prefix is null"), contents.where("prefix is not null")
    groups = max(1, -(-small.count() // GROUP))
    inside = small.withColumn("group", F.pmod(F.xxhash64("mark"), F.lit(groups))).groupBy("group").applyInArrow(_subtrees(window), "mark long, words long, offset int")
    lows = written(large.groupBy("prefix").agg(F.min("first").alias("low")), "repeats")
    inside = inside.union(large.join(lows, "prefix").where("low < first").select("mark", "words", "offset"))
    offsets = written(inside.groupBy("mark", "words").agg(F.collect_set("offset").alias("offsets")), "repeats")
    known = written(distinct.join(offsets, ["mark", "words"], "left").select("mark", "words", "first", "offsets"), "repeats")
    whole = F.array(F.struct("start", "windows"))
    parts = F.transform(F.coalesce("offsets", F.array().cast("array<int>")), lambda o: F.struct((F.col("start") + o).alias("start"), F.lit(1).alias("windows")))
    placed = found.join(known, ["mark", "words"]).select("doc_id", "code", F.when(F.col("doc_id") > F.col("first"), whole).otherwise(parts).alias("runs"))
    return placed.where(F.size("runs") > 0).groupBy("doc_id", "code").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of windows that a document of smaller id also holds.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept`` (the words left, joined by one space). Windows are judged on the
    input. A null text has no words. Rows without an id neither lose words nor
    cost others any; rows that share an id don't count as earlier to each other.
    """
    runs = written(covered_windows(docs, window), "repeats").withColumnsRenamed({"doc_id": "of_id", "code": "of_code"})
    texts = docs.select("doc_id", text_code().alias("code"), "text")
    joined = texts.join(runs, (texts["doc_id"] == runs["of_id"]) & (texts["code"] == runs["of_code"]), "left").select("doc_id", "text", "runs")

    def run(batches):
        for block in text_blocks(batches):
            rows = []
            for text, runs in zip(block.column("text").to_pylist(), block.column("runs")):
                words = (text or "").encode().split()
                n, removed = len(words), 0
                if runs.is_valid:
                    start, count = (runs.values.field(k).to_numpy() for k in ("start", "windows"))
                    change = np.zeros(n + 1, dtype=np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count + window - 1, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    removed = n - int(keep.sum())
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                rows.append((n, removed, b" ".join(words)))
            n, removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return map_arrow(joined, run, "doc_id long, n_words long, n_removed long, kept string")
