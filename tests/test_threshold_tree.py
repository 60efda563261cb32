"""Trees on continuous features against a plain recursive tree."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from foldwise.models.threshold_tree import condensed, merged, threshold_tree


def plain_tree(rows, weight, cuts, min_leaf, limit, depth=0):
    """Nested (feature, threshold, left, right), or the predicted class of a leaf."""
    def mass(part):
        n = Counter(y for _, y in part)
        return {y: n[y] * weight[y][0] / weight[y][1] for y in sorted(n)}

    def gini(m):
        return 1 - sum((v / sum(m.values())) ** 2 for v in m.values())

    own = mass(rows)
    pred = min(own, key=lambda y: (-own[y], y))
    best = None
    for j, values in enumerate(cuts):
        for cut in values:
            parts = [r for r in rows if r[0][j] <= cut], [r for r in rows if r[0][j] > cut]
            if min(map(len, parts)) >= min_leaf:
                below = [mass(p) for p in parts]
                gain = round(gini(own) - sum(sum(m.values()) * gini(m) for m in below) / sum(own.values()), 12)
                if gain > 0 and (best is None or gain > best[0]):
                    best = gain, j, cut, parts
    if best is None or depth == limit:
        return pred
    return best[1], best[2], *[plain_tree(p, weight, cuts, min_leaf, limit, depth + 1) for p in best[3]]


def answer(node, x):
    while isinstance(node, tuple):
        node = node[2 + (x[node[0]] > node[1])]
    return node


CANDS = [{"max_depth": d, "min_samples_leaf": m} for d in (None, 0, 2, 4) for m in (1, 6)]


@pytest.mark.parametrize("held_cells", [1 << 22, 60])
def test_equals_a_plain_recursive_tree(spark, held_cells):
    rng = np.random.default_rng(7)
    rows = []
    for split, n in (("a", 90), ("b", 70)):
        X = np.column_stack([rng.normal(size=n).round(1), rng.normal(size=n) * 1000, np.full(n, 3.5)])
        y = np.where(X[:, 0] + X[:, 1] / 1000 > 0.3, 4, np.where(X[:, 0] > 0, 2, 1))
        rows += [(split, i, int(c), *x.tolist(), i % 3 == 0) for i, (x, c) in enumerate(zip(X, y))]
    table = spark.createDataFrame(rows, "split string, screening_id long, label int, f0 double, f1 double, f2 double, held boolean").repartition(4)
    train, test = table.where("not held").drop("held"), table.where("held").drop("held", "label")
    got = threshold_tree(spark, train, test, ["split"], ["f0", "f1", "f2"], CANDS, held_cells).collect()
    found = {(r.split, r.cand_ord, r.screening_id): r.pred for r in got}
    assert len(got) == len(found)
    expected = {}
    for split in ("a", "b"):
        own = [(r[3:6], r[2]) for r in rows if r[0] == split and not r[6]]
        n = Counter(y for _, y in own)
        weight = {y: (len(own), len(n) * n[y]) for y in n}
        values = [np.unique([x[j] for x, _ in own]) for j in range(3)]
        cuts = [((v[1:] + v[:-1]) / 2).tolist() for v in values]
        for i, c in enumerate(CANDS, 1):
            root = plain_tree(own, weight, cuts, c["min_samples_leaf"], c["max_depth"])
            expected |= {(split, i, r[1]): answer(root, r[3:6]) for r in rows if r[0] == split and r[6]}
    assert found == expected


def test_summaries_keep_ranks():
    values = np.random.default_rng(9).normal(size=50_000)
    parts = [condensed(*merged(v, np.ones(len(v), int)), 512) for v in np.array_split(values, 10)]
    value, mass = condensed(*merged(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])), 64)
    assert mass.sum() == 50_000 and len(value) <= 64
    true = np.searchsorted(np.sort(values), value, side="right")
    assert np.abs(true - np.cumsum(mass)).max() <= 50_000 / 256 + 10
    heavy = condensed(*merged(np.r_[np.zeros(900), values[:100]], np.ones(1000, int)), 16)
    assert len(heavy[0]) <= 16 and heavy[1][heavy[0] == 0.0] == [900]
