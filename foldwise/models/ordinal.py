"""Logistic regression that respects the order of the classes.

The classes in ascending order are levels 1 to K. One weight vector w places a row on a
line, and K - 1 ascending thresholds cut the line: P(level <= j) = 1 / (1 + exp(w.x - t_j)).
The fit minimises ``0.5 * |w|^2 - strength * sum(weight * ln P(own level))``, which is
convex, by damped Newton steps; the thresholds are not penalised. Items are scaled and
classes weighted by the training rows. A task fits one split from its distinct patterns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.common import SID, class_weights, compressed, feature_vector, scaling_stats, spread_groups, with_sid
from foldwise.session import ship_package

MAX_STEPS = 200


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def probabilities(params: np.ndarray, X: np.ndarray, levels: int) -> np.ndarray:
    """Probability of every level for each row; negative where thresholds are out of order."""
    upto = params[X.shape[1] :] - (X @ params[: X.shape[1]])[:, None]
    upto = np.column_stack([np.full(len(X), -np.inf), upto, np.full(len(X), np.inf)])
    low, high = upto[:, :-1], upto[:, 1:]
    # Both tails are taken from the side on which the difference keeps its digits.
    with np.errstate(invalid="ignore"):
        flip = np.nan_to_num(low + high) > 0
    return np.where(flip, _sigmoid(-low) - _sigmoid(-high), _sigmoid(high) - _sigmoid(low))


def objective(params: np.ndarray, X: np.ndarray, level: np.ndarray, cost: np.ndarray, levels: int) -> float:
    """Penalised loss; infinite outside the thresholds' order. ``level`` counts from 0."""
    own = probabilities(params, X, levels)[np.arange(len(X)), level]
    return np.inf if (own <= 0).any() else 0.5 * float((params[: X.shape[1]] ** 2).sum()) - float(cost @ np.log(own))


def fit_levels(X: np.ndarray, level: np.ndarray, cost: np.ndarray, levels: int) -> np.ndarray:
    """Weights and thresholds at the minimum."""
    n, width = X.shape
    share = np.cumsum(np.bincount(level, cost, levels))[:-1] / cost.sum()
    params = np.r_[np.zeros(width), np.log(share / (1 - share))]
    rows = np.arange(n)
    here = objective(params, X, level, cost, levels)
    for _ in range(MAX_STEPS):
        own = probabilities(params, X, levels)[rows, level]
        line = X @ params[:width]
        grad, hess = np.r_[params[:width], np.zeros(levels - 1)], np.diag(np.r_[np.ones(width), np.full(levels - 1, 1e-12)])
        slopes, sides = [], []
        for step, sign in ((0, -1.0), (-1, 1.0)):  # the threshold above a row's level, then the one below
            at = level + step
            real = (at >= 0) & (at < levels - 1)
            place = np.where(real, at, 0)
            s = _sigmoid(params[width + place] - line)
            density = np.where(real, s * (1 - s), 0.0)
            side = np.zeros((n, width + levels - 1))
            side[:, :width] = -X
            side[rows[real], width + place[real]] = 1.0
            grad += side.T @ (cost * sign * density / own)
            hess += side.T @ (side * (cost * (sign * density * (1 - 2 * s) / own + (density / own) ** 2))[:, None])
            slopes.append(sign * density / own)
            sides.append(side)
        cross = sides[0].T @ (sides[1] * (cost * slopes[0] * slopes[1])[:, None])
        move = -np.linalg.solve(hess + cross + cross.T, grad)
        gain = -float(grad @ move)
        if gain < 1e-12 * (1 + abs(here)):
            return params
        length = 1.0
        while (there := objective(params + length * move, X, level, cost, levels)) > here - 1e-4 * length * gain and length > 1e-10:
            length /= 2
        if length <= 1e-10:
            return params
        params, here = params + length * move, there
    raise RuntimeError(f"no minimum after {MAX_STEPS} steps")


def ordinal(spark: SparkSession, train: DataFrame, test: DataFrame, keys: list[str], features: list[str], strength: float = 1.0) -> DataFrame:
    """Predict every test row: the keys, screening_id and ``pred``, ties to the lowest class."""
    ship_package(spark)
    tr, te = with_sid(train, keys), with_sid(test, keys)
    stats = scaling_stats(tr, features).checkpoint()
    data = compressed(feature_vector(tr, features, stats), class_weights(tr)).select(SID, "label", "x", "w")
    rows = feature_vector(te, features, stats).select(SID, *keys, "screening_id", "x", F.xxhash64("x").alias("pattern"))
    asked = rows.select(SID, "pattern", "x").dropDuplicates([SID, "pattern"])

    def run(key: tuple, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = asked[[SID, "pattern"]] if len(own) else asked[[SID, "pattern"]].iloc[:0]
        if not len(out):
            return out.assign(pred=[])
        labels, level = np.unique(own["label"], return_inverse=True)
        if len(labels) == 1:
            return out.assign(pred=labels[0])
        params = fit_levels(np.vstack(own["x"].to_numpy()), level, strength * own["w"].to_numpy(), len(labels))
        return out.assign(pred=labels[probabilities(params, np.vstack(asked["x"].to_numpy()), len(labels)).argmax(axis=1)])

    pred = spread_groups(data, SID).groupBy(SID).cogroup(spread_groups(asked, SID).groupBy(SID)).applyInPandas(run, f"{SID} string, pattern long, pred int")
    return rows.join(pred, [SID, "pattern"]).select(*keys, "screening_id", "pred")
