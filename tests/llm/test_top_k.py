"""Exact top-k search against a full sort."""

from __future__ import annotations

import numpy as np

from foldwise.llm import top_k


def brute_force(rows, k):
    usable = sorted({(i, tuple(int(np.floor(64 * float(x))) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)})
    out = []
    for i, v in usable:
        if i % 20 == 0:
            found = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i and len(w) == len(v))
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(found[:k], 1)]
    return sorted(out)


def test_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CELL_QUERIES", 7)
    monkeypatch.setattr(top_k, "CELL_VECTORS", 50)
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(200)]
    same = [0.5] * 6
    rows += [(i, same) for i in range(200, 280)] + [(260, same), (260, same)]
    rows += [(300, None), (301, [None, 1.0]), (302, [float("nan")] * 6), (320, [float("inf")] * 6), (None, same), (340, [1.0, 2.0]), (341, [1e6, -1e6]), (360, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    vectors = top_k.quantized(table)
    got = top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 20)
    assert top_k.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_histograms_alone_find_the_kth_score(spark):
    # 41 vectors score higher than the 110 that tie for the last 29 places.
    rows = [(i, [float(i // 10 if i > 100 else 95), 0.0]) for i in range(1, 1001)] + [(0, [1.0, 0.0])]
    vectors = top_k.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = top_k.top_k(vectors.where("vec_id = 0"), vectors, 70).orderBy("rank").collect()
    expected = sorted(((-64 * 64 * int(v[0]), i) for i, v in rows if i))[:70]
    assert [(-r.score, r.vec_id) for r in got] == expected
