"""Clustering of vectors around centroids, in integers and with column expressions only.

The centroids of a round are literals in the plan: each row measures its squared
distance to all of them with array functions and takes the least (distance, number).
Column sums and counts per cluster then give the next centroids, so a round sends one
row per cluster and task, and the driver holds only the centroids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import written

SCALE = 256
# Larger components could take the squared distance beyond 64 bits.
LARGEST = 1 << 26


def quantized(vectors: DataFrame, size: int, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector`` (floor(scale * x) of every component) of usable rows.

    Usable vectors have ``size`` components, none null, non-finite or, when scaled,
    beyond 2**26. Repeated rows and rows with a null id stay.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v * scale) > LARGEST))
    rows = vectors.where(x.isNotNull() & (F.size(x) == size) & ~bad)
    return rows.select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest SHA-256 under a seed; null ids come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.vector for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """Struct (distance, cluster) of the nearest centroid; ties go to the smaller number."""
    # One text makes all literals at once; a call for each would take longer than a round.
    table = F.expr("array(" + ", ".join(f"named_struct('cluster', {i}, 'at', array({', '.join(f'{v}L' for v in c)}))" for i, c in enumerate(centroids)) + ")")

    def measured(c: Column) -> Column:
        squares = F.zip_with("vector", c["at"], lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(squares, F.lit(0).cast("long"), lambda total, v: total + v).alias("distance"), c["cluster"].alias("cluster"))

    return F.array_min(F.transform(table, measured))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Centroids after one round: floor of the mean of their vectors; empty ones stay."""
    size = len(centroids[0])
    sums = [F.sum(F.element_at("vector", i + 1)).alias(f"s{i}") for i in range(size)]
    found = vectors.withColumn("cluster", nearest(centroids)["cluster"]).groupBy("cluster").agg(F.count("*").alias("n"), *sums)
    means = {r.cluster: [r[f"s{i}"] // r.n for i in range(size)] for r in found.collect()}
    return [means.get(i, c) for i, c in enumerate(centroids)]


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> DataFrame:
    """Cluster the rows of :func:`quantized` around at most ``k`` centroids.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sum over the cluster and over all; null beyond 64 bits) and
    ``centroid`` (the components). With fewer than ``k`` rows every row starts a
    cluster; of equal centroids the one with the smallest number gets the vectors.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = written(vectors, "centroids")
    centroids = first_centroids(vectors, k, seed)
    if not centroids:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    own = nearest(centroids)
    placed = written(vectors.select("vec_id", own.alias("own")).select("vec_id", "own.cluster", "own.distance"), "centroids")
    sums = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: int(total) if total < 1 << 63 else None
    whole = fits(sum(sums.values()))
    totals = spark.createDataFrame([(i, fits(total), whole, centroids[i]) for i, total in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def digest(centroid: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the components, joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
