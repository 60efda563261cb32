"""Boosted trees against a plain recursive version that holds every row."""

from __future__ import annotations

import math
import random

from foldwise.models.boosted import boosted_trees

NAMES = ["a", "b", "c", "d"]


def plain_leaf(rows, depth):
    """The rows' steps, as (row number, step), from a tree grown on (number, x, g, h)."""
    value = lambda part: sum(r[2] for r in part) ** 2 / (sum(r[3] for r in part) + 1)
    sides = [[[r for r in rows if r[1][j] == v] for v in (0, 1)] for j in range(len(NAMES))]
    gains = [round(value(no) + value(yes) - value(rows), 9) for no, yes in sides]
    if depth == 0 or max(gains) <= 0:
        return [(r[0], -sum(r[2] for r in rows) / (sum(r[3] for r in rows) + 1)) for r in rows]
    return [step for side in sides[gains.index(max(gains))] for step in plain_leaf(side, depth - 1)]


def plain_boost(train, test, rounds, rate, depth):
    classes = sorted({y for _, y in train})
    n = {c: sum(y == c for _, y in train) for c in classes}
    rows = [(x, y, len(train) / (len(classes) * n[y])) for x, y in train] + [(x, None, 0.0) for x in test]
    score = [[0.0] * len(classes) for _ in rows]
    for _ in range(rounds):
        p = [[math.exp(s) / sum(map(math.exp, own)) for s in own] for own in score]
        for k, c in enumerate(classes):
            grown = [(i, x, w * (p[i][k] - (y == c)), w * p[i][k] * (1 - p[i][k])) for i, (x, y, w) in enumerate(rows)]
            for i, step in plain_leaf(grown, depth):
                score[i][k] += rate * step
    return [classes[max(range(len(classes)), key=lambda k: (round(own[k], 9), -k))] for own in score[len(train) :]]


def test_predictions_equal_a_plain_version(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):
        x = tuple(rng.randrange(2) for _ in NAMES)
        y = 2 + x[0] + (x[1] ^ x[2]) if rng.random() < 0.8 else rng.choice([2, 3, 4, 9])
        rows.append(("t", i % 3, i, y, *x))
    rows += [("alone", 0, 1000, 1, 0, 0, 0, 0), ("one class", 0, 1001, 5, 0, 1, 0, 1), ("one class", 1, 1002, 5, 1, 1, 0, 1)]
    table = spark.createDataFrame(rows, "target string, fold int, screening_id long, label int, a int, b int, c int, d int")
    got = {r.screening_id: r.pred for r in boosted_trees(table, NAMES, rounds=12, rate=0.3, max_depth=3).collect()}
    own = [r for r in rows if r[0] == "t"]
    for fold in range(3):
        test = [r for r in own if r[1] == fold]
        expected = plain_boost([(r[4:], r[3]) for r in own if r[1] != fold], [r[4:] for r in test], 12, 0.3, 3)
        assert [got[r[2]] for r in test] == expected
    assert (got[1000], got[1001], got[1002]) == (None, 5, 5)
    assert len(got) == len(rows)


def test_no_rows(spark):
    table = spark.createDataFrame([], "target string, fold int, label int, a int")
    assert boosted_trees(table, ["a"]).count() == 0
