"""Gradient-boosted trees on pass/fail features, one tree per class and round.

Rows with equal answers always share their scores, so a split's training set is
held as one row per answer pattern with the weight of each class. With m features
that is at most 2**m rows, however many were observed, and one task boosts a split.
The patterns to predict take part without weight and leave with their scores.

Rules: scores start at 0 and p is their softmax. Every round grows one tree per
class, all from the same p, on g = w * (p - y) and h = w * p * (1 - p). With G and H
the sums over a node, V = G**2 / (H + 1); a node splits on the feature whose children's
summed V most exceeds its own (rounded to 9 decimals, ties to the earliest feature).
A leaf adds -rate * G / (H + 1). The highest score wins, ties to the lowest label.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.models.common import spread_groups
from foldwise.session import ship_package

MOST_FEATURES = 20  # patterns are bounded by 2**20


def _value(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def tree_steps(X: np.ndarray, g: np.ndarray, h: np.ndarray, max_depth: int) -> np.ndarray:
    """-G / (H + 1) of the leaf that each pattern reaches in a tree grown on g and h."""
    node = np.zeros(len(X), dtype=np.int64)
    for depth in range(max_depth):
        members = np.equal.outer(np.arange(2**depth), node).astype(float)
        all_g, all_h = members @ g, members @ h
        one_g, one_h = (members * g) @ X, (members * h) @ X
        apart = _value(one_g, one_h) + _value(all_g[:, None] - one_g, all_h[:, None] - one_h)
        gain = np.round(apart - _value(all_g, all_h)[:, None], 9)
        best = gain.argmax(axis=1)
        splits = gain.max(axis=1) > 0
        # A node that stays whole keeps all its patterns in the left child; it finds no split there either.
        node = 2 * node + np.where(splits[node], X[np.arange(len(X)), best[node]], 0).astype(np.int64)
    return (-np.bincount(node, g) / (np.bincount(node, h) + 1))[node]


def boost(X: np.ndarray, weight: np.ndarray, rounds: int, rate: float, max_depth: int) -> np.ndarray:
    """Scores of each pattern and class; ``weight`` is the training weight of each."""
    score, total = np.zeros(weight.shape), weight.sum(axis=1)
    for _ in range(rounds):
        p = np.exp(score - score.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        g, h = total[:, None] * p - weight, total[:, None] * p * (1 - p)
        score += rate * np.column_stack([tree_steps(X, g[:, k], h[:, k], max_depth) for k in range(weight.shape[1])])
    return score


def boosted_trees(rows: DataFrame, features: list[str], rounds: int = 100, rate: float = 0.1, max_depth: int = 3) -> DataFrame:
    """Held-out predictions of every fold: ``rows`` plus ``pred``.

    ``rows`` has target, fold, label and 0/1 features; a fold is predicted by the trees
    of the other folds' rows, each class weighing the same in total. ``pred`` is null
    for a target with a single fold, which leaves nothing to train on.
    """
    if len(features) > MOST_FEATURES:
        raise ValueError(f"at most {MOST_FEATURES} pass/fail features, not {len(features)}")
    ship_package(rows.sparkSession)
    bits = [F.shiftleft(F.col(c).cast("int"), i) for i, c in enumerate(features)]
    coded = rows.withColumn("_pattern", sum(bits, F.lit(0)))
    cells = coded.groupBy("target", "fold", "_pattern", "label").agg(F.count("*").alias("n")).checkpoint()
    held = cells.select("target", F.col("fold").alias("held")).distinct()
    # Each fold sees the cells of its whole target; its own count for nothing.
    dealt = cells.join(F.broadcast(held), "target").withColumn("n", F.when(F.col("fold") == F.col("held"), 0).otherwise(F.col("n")))
    width = len(features)

    def run(key, part):
        patterns, at = np.unique(part["_pattern"], return_inverse=True)
        seen = part["n"].to_numpy() > 0
        classes, label = np.unique(part["label"][seen], return_inverse=True)
        out = pd.DataFrame({"target": key[0], "fold": key[1], "_pattern": patterns})
        if not len(classes):
            return out.assign(pred=None)
        weight = np.zeros((len(patterns), len(classes)))
        np.add.at(weight, (at[seen], label), part["n"][seen])
        count = weight.sum(axis=0)
        X = (patterns[:, None] >> np.arange(width) & 1).astype(float)
        score = boost(X, weight * (count.sum() / (len(classes) * count)), rounds, rate, max_depth)
        return out.assign(pred=classes[np.round(score, 9).argmax(axis=1)])

    kinds = ", ".join(f"{c} {coded.schema[c].dataType.simpleString()}" for c in ("target", "fold", "_pattern"))
    found = spread_groups(dealt, "target", "held").groupBy("target", "held").applyInPandas(run, f"{kinds}, pred int")
    return coded.join(found, ["target", "fold", "_pattern"], "left").select(*rows.columns, "pred")
