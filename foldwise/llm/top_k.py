"""Exact top-k search by inner product with distributed histogram selection.

Every query meets every vector, in cells of a grid: queries are dealt over the
columns and vectors over the rows, so a cell is bounded whatever the input size.
Each pass scores all cells anew and counts all scores of a query that can still be
among its k best in a global histogram. That narrows the interval around the k-th best
score until the score is known. The last pass keeps what reaches it and breaks ties by
the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.common import written
from foldwise.session import ship_package

SCALE = 64
# Bins of a query's histogram; one more counts the scores above them.
BINS = 256
# Queries whose scores a task holds at once.
BLOCK = 64
# Vectors of one grid cell: on the query side and on the searched side.
CELL_QUERIES = 2048
CELL_VECTORS = 16_384


def quantized(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``vector`` (floor(scale * x) of every component) and ``code`` of usable rows.

    Rows are left out if their id or vector is null or the vector holds null or
    non-finite components. Rows that repeat id and vector count once.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~bad)
    rows = rows.select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    return rows.withColumn("code", F.xxhash64("vector")).dropDuplicates(["vec_id", "code"])


def _matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of the table by dimension."""
    column = table.column("vector").combine_chunks()
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    out = {}
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        out[size] = rows, values[starts[rows][:, None] + np.arange(size)]
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; floats carry them while every sum stays exact."""
    size = queries.shape[1]
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * size
    kind = np.float32 if top < 2**24 else np.float64 if top < 2**53 else np.int64
    return queries.astype(kind) @ vectors.astype(kind).T


def _cell(k: int, last: bool):
    """Compare the queries and vectors of one cell; gives histogram counts, or the rows kept."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and vectors.num_rows:
            ids, codes, lows, widths = (queries.column(n).to_numpy() for n in ("vec_id", "code", "low", "width"))
            found, theirs = vectors.column("vec_id").to_numpy(), _matrices(vectors)
            for size, (rows, matrix) in _matrices(queries).items():
                if size not in theirs:
                    continue
                columns, others = theirs[size]
                order = np.argsort(found[columns], kind="stable")
                names, others = found[columns][order], others[order]
                for i in range(0, len(rows), BLOCK):
                    part = rows[i : i + BLOCK]
                    scores, low = _scores(matrix[i : i + BLOCK], others).astype(np.int64), lows[part][:, None]
                    counted = (scores >= low) & (names != ids[part][:, None])
                    if last:
                        # Of equal k-th scores only the smallest ids can stay.
                        tied = counted & (scores == low)
                        row, at = np.nonzero(counted & (~tied | (np.cumsum(tied, axis=1) <= k)))
                        out.append((ids[part][row], codes[part][row], names[at], scores[row, at]))
                    else:
                        row, at = np.nonzero(counted)
                        bins = np.minimum((scores[row, at] - lows[part][row]) // widths[part][row], BINS)
                        sums = np.bincount(row * (BINS + 1) + bins, minlength=len(part) * (BINS + 1)).reshape(len(part), -1)
                        # Bins below k scores of this cell alone can't hold the k-th best of all.
                        above = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1] - sums
                        row, at = np.nonzero((sums > 0) & (above < k))
                        out.append((ids[part][row], codes[part][row], at, sums[row, at]))
        parts = [np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("query_id", "code", "item", "value"), parts)))

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of the highest inner product for every query.

    Both tables come from :func:`quantized`. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. A vector is
    never its own neighbour, only vectors of the same length are compared, and a
    query with fewer than ``k`` partners gets all of them. Queries that share an
    id but not a vector are answered separately. Products beyond 64 bits wrap.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = written(vectors, "top_k"), written(queries, "top_k")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    n, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    n_queries = queries.count()
    columns, lines = max(1, -(-n_queries // CELL_QUERIES)), max(1, -(-n // CELL_VECTORS))
    bound = min(int((longest or 0.0) ** 2) + 2, 2**62)
    passes = max(1, math.ceil(math.log(2 * bound, BINS)))
    vectors = vectors.withColumn("line", F.pmod(F.xxhash64("code", "vec_id"), F.lit(lines)))
    vectors = vectors.withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))).groupBy("line", "column")

    def compare(state: DataFrame, last: bool) -> DataFrame:
        dealt = state.withColumn("column", F.pmod(F.xxhash64("code", "vec_id"), F.lit(columns)).cast("int"))
        dealt = dealt.withColumn("line", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lines - 1).cast("long"))))
        return dealt.groupBy("line", "column").cogroup(vectors).applyInArrow(_cell(k, last), "query_id long, code long, item long, value long")

    width = -(-2 * bound // BINS)
    state = queries.withColumns({"low": F.lit(-bound).cast("long"), "width": F.lit(width).cast("long")})
    for _ in range(passes):
        counts = compare(state, False).groupBy("query_id", "code", "item").agg(F.sum("value").alias("n"))
        down = Window.partitionBy("query_id", "code").orderBy(F.desc("item"))
        counts = counts.withColumn("upto", F.sum("n").over(down))
        # The highest bin at which the count reaches k holds the k-th best score.
        bins = counts.where(F.col("upto") >= k).groupBy("query_id", "code").agg(F.max("item").alias("bin"))
        bins = bins.withColumnsRenamed({"query_id": "vec_id"})
        low = F.col("low") + F.coalesce("bin", F.lit(0)) * F.col("width")
        finer = F.greatest(F.lit(1), F.ceil(F.col("width") / BINS)).cast("long")
        state = state.join(bins, ["vec_id", "code"], "left").select("vec_id", "vector", "code", low.alias("low"), finer.alias("width"))
        state = written(state, "top_k")
    best = Window.partitionBy("query_id", "code").orderBy(F.desc("value"), "item")
    ranked = compare(state, True).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("item").alias("vec_id"), F.col("value").alias("score"))
