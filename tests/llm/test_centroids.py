"""Clustering in integers against plain Python."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from foldwise.llm import centroids


def brute_force(rows, k, rounds, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) and abs(x) < 2**18 for x in v)]
    order = lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1])
    centres = [v for _, v in sorted(kept, key=order)[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        centres = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else c for i, c in enumerate(centres)]
    placed = [(i, *place(v)) for i, v in kept]
    total = sum(d for _, d, _ in placed)
    return [(i, c, d, sum(e for _, e, o in placed if o == c), total, centres[c]) for i, d, c in placed]


def test_equals_plain_python(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=4).round(2).tolist()) for i in range(150)] + [(i, [0.5, -0.5, 0.0, 1.0]) for i in range(150, 230)]
    rows += [(7, rows[7][1]), (None, [0.1] * 4), (300, None), (301, [None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), (304, [1.0]), (305, [1e30] * 4), (306, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    for k, rounds in ((9, 5), (400, 1)):
        got = centroids.cluster(centroids.quantized(table, 4), k, rounds, 2)
        assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(brute_force(rows, k, rounds, 2), key=str)
    nothing = centroids.cluster(centroids.quantized(table.limit(0), 4), 3, 2)
    assert nothing.count() == 0 and nothing.columns == got.columns


def test_digest_joins_components(spark):
    row = spark.createDataFrame([([1, -20, 3],)], "c array<long>").select(centroids.digest(F.col("c"))).first()
    assert row[0] == hashlib.sha256(b"1,-20,3").hexdigest()
