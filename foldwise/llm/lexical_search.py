"""Ranked lexical search with a compressed quadtree over the term-document grid.

A block of documents is a grid: its columns are the documents, its rows the terms
that the items ask for, and a point holds the impact of a term in a document. Every
quadtree level keeps its non-empty cells with the largest impact below them. For an
item, the paths of its rows descend jointly over the same range of documents; the sum
of their maxima bounds the score of every document in that range, so ranges are opened
best first and those that can't reach the k-th score found so far are never opened.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.common import Words, map_arrow, text_blocks, written

# Everything but ASCII letters, digits and non-ASCII characters separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Most bytes of item texts whose terms are looked for in one pass over the documents.
ITEM_BYTES = 2 << 20
# Most documents and points of one quadtree.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_POINTS = 1 << 20
# Document ranges opened together.
OPENED = 256


def terms_of(texts: pa.Array) -> Words:
    """Terms of the texts, with A-Z lower-cased."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets, data = texts.buffers()[1:]
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]).translate(TERM_BYTES)
    return Words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds - bounds[0]), pa.py_buffer(plain)]))


class Quadtree:
    """Largest values in the quadrants of a grid, level by level; only non-empty cells are kept.

    A cell knows its quadrants as a range of the next level, where each has a number:
    0 and 1 for the upper rows, 2 and 3 for the lower, odd ones for the right columns.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: int, columns: int):
        self.height = max(1, int(max(rows, columns) - 1).bit_length())
        code = np.zeros(len(row), dtype=np.int64)
        for bit in range(self.height):
            code |= ((row >> bit & 1) << (2 * bit + 1)) | ((column >> bit & 1) << (2 * bit))
        order = np.argsort(code, kind="stable")
        code, value = code[order], value[order]
        self.largest, self.quadrant, self.below = [value], [(code & 3).astype(np.uint8)], [np.zeros(0, np.int64)]
        for _ in range(self.height):
            code = code >> 2
            start = np.flatnonzero(np.r_[True, code[1:] != code[:-1]]) if len(code) else np.zeros(0, np.int64)
            self.below.insert(0, np.r_[start, len(code)])
            code = code[start]
            self.largest.insert(0, np.maximum.reduceat(self.largest[0], start) if len(start) else value[:0])
            self.quadrant.insert(0, (code & 3).astype(np.uint8))

    def child(self, level: int, cell: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """Number, one level down, of a quadrant of each cell; -1 where it is empty."""
        first, end = self.below[level][cell], self.below[level][cell + 1]
        out = np.full(cell.shape, -1, dtype=np.int64)
        for step in range(4):
            at = first + step
            hit = (cell >= 0) & (at < end)
            hit[hit] = self.quadrant[level + 1][at[hit]] == quadrant[hit]
            out[hit] = at[hit]
        return out

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns of the highest weighted sum over the rows, and the sums; ties go to the left."""
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.largest[-1]) or not len(rows):
            return best, scores
        # Open ranges of each level: the cell of every row, the first column, the bound.
        waiting = [(np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64), np.array([self.largest[0][0] * weights.sum()]))]
        waiting += [tuple(a[:0] for a in waiting[0])] * (self.height - 1)
        floor, edge = 0, 0

        def hopeful(first: np.ndarray, bound: np.ndarray) -> np.ndarray:
            return (bound > floor) | ((bound == floor) & (first < edge))

        while True:
            level = max(range(self.height), key=lambda n: (waiting[n][2].max(initial=0), n))
            cell, first, bound = (a[hopeful(*waiting[level][1:])] for a in waiting[level])
            if not len(bound):
                return best, scores
            order = np.argpartition(-bound, OPENED) if len(bound) > OPENED else np.arange(len(bound))
            waiting[level] = tuple(a[order[OPENED:]] for a in (cell, first, bound))
            cell, first = cell[order[:OPENED]], first[order[:OPENED]]
            lower = (rows >> (self.height - level - 1) & 1) * 2
            for side in (0, 1):
                down = self.child(level, cell, np.broadcast_to(lower + side, cell.shape))
                reached = np.where(down >= 0, self.largest[level + 1][down], 0) @ weights
                start = first + (side << (self.height - level - 1))
                good = hopeful(start, reached)
                if level + 1 < self.height:
                    found = down[good], start[good], reached[good]
                    waiting[level + 1] = tuple(map(np.concatenate, zip(waiting[level + 1], found)))
                    continue
                best, scores = np.r_[best, start[good]], np.r_[scores, reached[good]]
                order = np.lexsort((best, -scores))[:k]
                best, scores = best[order], scores[order]
                if len(best) == k:
                    floor, edge = scores[-1], best[-1]


def _postings(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """Per document: its number of terms, and which of the asked ones it holds how often."""
    table = docs.sparkSession.sparkContext.broadcast(asked)

    def run(batches):
        asked = table.value
        for block in text_blocks(batches):
            words = terms_of(block.column("text"))
            at = np.minimum(np.searchsorted(asked, words.code), len(asked) - 1)
            hit = asked[at] == words.code
            key, times = np.unique(words.doc[hit] * len(asked) + at[hit], return_counts=True)
            bounds = pa.array(np.searchsorted(key, np.arange(block.num_rows + 1) * len(asked)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in ((key % len(asked)).astype(np.int32), times.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(np.diff(words.first)), *lists], names=["doc_id", "n_terms", "terms", "times"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, n_terms long, terms array<int>, times array<long>")


def _blocks(batches):
    """Postings of documents gathered into tables of bounded size."""
    held, documents, points = [], 0, 0
    for batch in batches:
        sizes = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
        start = 0
        for row, size in enumerate(sizes.tolist()):
            if documents and (documents == BLOCK_DOCUMENTS or points + size > BLOCK_POINTS):
                yield pa.Table.from_batches([*held, batch.slice(start, row - start)])
                held, start, documents, points = [], row, 0, 0
            documents, points = documents + 1, points + size
        held.append(batch.slice(start))
    if documents:
        yield pa.Table.from_batches(held)


def _search_pass(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """Best documents of every block for each item; ``items`` holds (item_id, text)."""
    spark = docs.sparkSession
    words = terms_of(pa.array([text for _, text in items], pa.string()))
    asked = np.unique(words.code)
    found = written(_postings(docs, asked if len(asked) else np.zeros(1, np.uint64)), "lexical_search")
    n, total = found.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    held = {r.term: r.df for r in found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()}
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(asked))], dtype=np.int64)
    queries = []
    for i, (item_id, _) in enumerate(items):
        rows, times = np.unique(np.searchsorted(asked, words.code[words.first[i] : words.first[i + 1]]), return_counts=True)
        known = np.array([r in held for r in rows.tolist()], dtype=bool)
        queries.append((i, item_id, rows[known], weight[rows[known]] * times[known]))
    shared = spark.sparkContext.broadcast(queries)

    def run(batches):
        for block in _blocks(batches):
            # Columns follow the ids, so that ties fall to the smaller one.
            block = block.take(pc.sort_indices(block.column("doc_id")))
            terms, times = (block.column(c).combine_chunks() for c in ("terms", "times"))
            sizes = pc.list_value_length(terms).to_numpy(zero_copy_only=False)
            column, times = np.repeat(np.arange(len(sizes)), sizes), times.flatten().to_numpy()
            # Python integers, since the product of the counts may exceed 64 bits.
            length = np.array([75 + 25 * x * n // (total or 1) for x in block.column("n_terms").to_pylist()], dtype=np.int64)
            impact = 1_000_000_000 * times // (1000 * times + 12 * length[column])
            tree = Quadtree(terms.flatten().to_numpy().astype(np.int64), column, impact, len(asked), len(sizes))
            for i, item_id, rows, weights in shared.value:
                at, score = tree.best_columns(rows, weights, k)
                own = [pa.array([v] * len(at), pa.int64()) for v in (i, item_id)]
                yield pa.RecordBatch.from_arrays([*own, block.column("doc_id").take(pa.array(at)).combine_chunks(), pa.array(score)], names=["item", "item_id", "doc_id", "score"])

    best = map_arrow(found, run, "item long, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other
    columns are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``. Equal scores are ranked by ``doc_id``, nulls last. A null or empty text
    has no terms: such documents are never found and such items find nothing. Repeated
    documents are ranked each, repeated items once; items that share an id but not a
    text are answered separately. Items are read in passes of bounded size, each over
    all documents.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, out = max(1, -(-size // ITEM_BYTES)), None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        found = _search_pass(docs, [tuple(r) for r in part], k) if part or i == 0 else None
        out = found if out is None else out.unionByName(found) if found is not None else out
    return out
