"""Class-weighted Gini trees on continuous features, split at thresholds.

Every feature of a training split is cut into at most ``BINS`` bins at quantiles
found from summaries that each partition condenses; with no more distinct values
than bins, every value has its own bin and the splits are exact. A node splits at the
(feature, threshold) that most lowers the weighted Gini impurity: gains are compared
after rounding to 12 decimals, ties go to the earliest feature, then to the lowest
threshold. It must be impure, and both children must hold ``min_leaf`` rows. A
threshold lies halfway between the bin's value and the next one of the split.

Nodes with many rows are split by histograms summed over the cluster, one job a
level. Once a node's rows fit one task, that task grows the whole subtree and
predicts the test rows that reached it, so no tree is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.common import SID, class_weights, spread_groups, with_sid
from foldwise.session import ship_package

BINS = 256
# Points that a partition keeps of a feature; ranks are off by at most 2 / SUMMARY.
SUMMARY = 8 * BINS
# Most feature values of a node that one task takes (about 200 MB while it sorts them).
HELD_CELLS = 1 << 22

CAND = "cand_ord"


def condensed(values: np.ndarray, mass: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size`` of the ascending values, each standing for itself and those skipped before it.

    They lie at equal steps of the mass; a value with more mass than a step stands for itself alone.
    """
    if len(values) <= size:
        return values, mass
    upto, steps = np.cumsum(mass), size // 2
    share = upto * steps // upto[-1]
    heavy = mass * steps > upto[-1]
    last = np.flatnonzero((np.diff(share, prepend=0) > 0) | np.r_[heavy[1:], False])
    return values[last], np.diff(upto[last], prepend=0)


def merged(values: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct values with their summed mass."""
    distinct, at = np.unique(values, return_inverse=True)
    return distinct, np.bincount(at, mass).astype(np.int64)


def thresholds(train: DataFrame, width: int, bins: int = BINS) -> dict[str, list[np.ndarray]]:
    """Ascending thresholds of every feature for each split; ``train`` has _sid and x.

    Only the thresholds come to the driver: at most ``bins`` - 1 per feature and split.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
        for pdf in batches:
            for sid, part in pdf.groupby(SID, sort=False):
                for j, column in enumerate(np.vstack(part["x"].to_numpy()).T):
                    old = held.get((sid, j), (column[:0], np.zeros(0, np.int64)))
                    both = merged(np.r_[old[0], column], np.r_[old[1], np.ones(len(column), np.int64)])
                    held[sid, j] = condensed(*both, SUMMARY)
        yield pd.DataFrame([(sid, j, v.tolist(), m.tolist()) for (sid, j), (v, m) in held.items()], columns=[SID, "feature", "value", "mass"])

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        value, _ = condensed(*merged(np.concatenate(pdf["value"].to_numpy()), np.concatenate(pdf["mass"].to_numpy())), bins)
        return pd.DataFrame({SID: [pdf[SID].iloc[0]], "feature": [pdf["feature"].iloc[0]], "cuts": [((value[1:] + value[:-1]) / 2).tolist()]})

    parts = train.select(SID, "x").mapInPandas(summarise, f"{SID} string, feature int, value array<double>, mass array<long>")
    found: dict[str, list[np.ndarray]] = {}
    for r in parts.groupBy(SID, "feature").applyInPandas(join, f"{SID} string, feature int, cuts array<double>").collect():
        found.setdefault(r[SID], [np.zeros(0)] * width)[r["feature"]] = np.array(r["cuts"])
    return found


def best_splits(node, feature, code, label, n, weight: tuple[np.ndarray, np.ndarray], min_leaf: int) -> pd.DataFrame:
    """One row per node from its histogram: prediction, and feature and code of the best split (-1: none).

    The histogram is sorted by node, feature and code; ``label`` numbers the classes, whose
    weight is a ratio of counts. Codes up to the chosen one go to the left child.
    """
    changed = lambda *keys: np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]
    classes = len(weight[0])
    new = changed(node, feature, code)
    cells = np.bincount((np.cumsum(new) - 1) * classes + label, n, int(new.sum()) * classes).reshape(-1, classes)
    node, feature, code = node[new], feature[new], code[new]
    new = changed(node, feature)
    group, first = np.cumsum(new) - 1, np.flatnonzero(new)
    last = np.r_[first[1:], len(node)] - 1
    upto = np.cumsum(cells, axis=0)
    before = upto[first] - cells[first]
    left, total = upto - before[group], (upto[last] - before)[group]
    mass = [part * weight[0] / weight[1] for part in (left, total - left, total)]
    whole = [m.sum(axis=1) for m in mass]
    gini = [1.0 - ((m / np.maximum(w, 1e-300)[:, None]) ** 2).sum(axis=1) for m, w in zip(mass, whole)]
    gain = np.round(gini[2] - (whole[0] * gini[0] + whole[1] * gini[1]) / whole[2], 12)
    fits = np.minimum(left.sum(axis=1), (total - left).sum(axis=1)) >= max(min_leaf, 1)
    good = np.flatnonzero(fits & (gain > 0) & ((total > 0).sum(axis=1) > 1))
    good = good[np.lexsort((code[good], feature[good], -gain[good], node[good]))]
    good = good[changed(node[good])] if len(good) else good
    heads = np.flatnonzero(changed(node))
    out = pd.DataFrame({"node": node[heads], "pred": np.round(mass[2][heads], 12).argmax(axis=1), "feature": -1, "code": -1})
    at = np.searchsorted(out["node"], node[good])
    out.loc[at, "feature"], out.loc[at, "code"] = feature[good], code[good]
    return out


def grow(codes: np.ndarray, label: np.ndarray, weight: tuple[np.ndarray, np.ndarray], min_leaf: int, times: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """A whole tree on the rows of one task: feature, code, left child and prediction of every node.

    A row stands for ``times`` equal ones, if given. The right child follows the left one;
    leaves have no feature (-1).
    """
    n, width = codes.shape
    times = np.ones(n, dtype=np.int64) if times is None else times
    at, rows, done = np.zeros(n, dtype=np.int64), np.arange(n), 0
    levels, size = [], 1
    while len(rows):
        key = ((at[rows, None] - done) * width + np.arange(width)) * BINS + codes[rows]
        cell, own = np.unique(key * len(weight[0]) + label[rows, None], return_inverse=True)
        count = np.bincount(own.ravel(), np.repeat(times[rows], width)).astype(np.int64)
        place, cls = np.divmod(cell, len(weight[0]))
        place, code = np.divmod(place, BINS)
        node, feature = np.divmod(place, width)
        level = best_splits(node, feature, code, cls, count, weight, min_leaf)
        inner = level["feature"].to_numpy() >= 0
        level["left"] = np.where(inner, size + 2 * (np.cumsum(inner) - 1), -1)
        levels.append(level)
        own = level.iloc[at[rows] - done]
        split = own["feature"].to_numpy() >= 0
        rows, own = rows[split], own[split]
        at[rows] = own["left"] + (codes[rows, own["feature"]] > own["code"])
        done, size = size, size + 2 * int(inner.sum())
    tree = pd.concat(levels, ignore_index=True)
    return {c: tree[c].to_numpy() for c in ("feature", "code", "left", "pred")}


def predictions_by_depth(tree: dict[str, np.ndarray], codes: np.ndarray) -> list[np.ndarray]:
    """Prediction of each row if the tree ended at depth 0, 1, ... down to its deepest leaf."""
    node, out = np.zeros(len(codes), dtype=np.int64), []
    while True:
        out.append(tree["pred"][node])
        inner = np.flatnonzero(tree["feature"][node] >= 0)
        if not len(inner):
            return out
        own = node[inner]
        node[inner] = tree["left"][own] + (codes[inner, tree["feature"][own]] > tree["code"][own])


def _depth(cand: dict) -> int | None:
    return None if cand.get("max_depth") in (None, "None") else int(cand["max_depth"])


def _coded(df: DataFrame, cuts, width: int, columns: dict[str, str]) -> DataFrame:
    """Replace x by one byte per feature, the number of its bin."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for sid, part in pdf.groupby(SID, sort=False):
                own = cuts.value.get(sid)
                if own is not None:
                    X = np.vstack(part.pop("x").to_numpy())
                    codes = np.column_stack([np.searchsorted(own[j], X[:, j]) for j in range(width)]).astype(np.uint8)
                    yield part.assign(codes=[row.tobytes() for row in codes])

    return df.select(*columns, "x").mapInPandas(run, ", ".join(f"{c} {t}" for c, t in columns.items()) + ", codes binary")


def _bytes(column: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint8).reshape(-1, width).astype(np.int64)


def _split_large_nodes(train: DataFrame, test: DataFrame, weights: dict, width: int, held_rows: int) -> tuple[DataFrame, DataFrame]:
    """Move rows down until no node has more than ``held_rows`` training rows, one job a level.

    Rows carry their ``node`` as the path from the root (0 left, 1 right), test rows
    also ``above``, the predictions of the nodes passed.
    """
    spark, shared = train.sparkSession, train.sparkSession.sparkContext.broadcast(weights)
    keys = [SID, "min_leaf", "node"]
    settled = train.limit(0)
    waiting = train
    while True:
        sizes = waiting.groupBy(*keys).count()
        large = sizes.where(F.col("count") > held_rows).drop("count").checkpoint()
        if large.isEmpty():
            return settled.unionByName(waiting), test
        # Few nodes are that large: at most one per held_rows rows of the table.
        busy = waiting.join(F.broadcast(large), keys)
        settled = settled.unionByName(waiting.join(F.broadcast(large), keys, "left_anti"))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for key, part in pdf.groupby(keys, sort=False):
                    label = np.searchsorted(shared.value[key[0]][0], part["label"])
                    classes = len(shared.value[key[0]][0])
                    cell = (np.arange(width) * BINS + _bytes(part["codes"], width)) * classes + label[:, None]
                    cell, n = np.unique(cell, return_counts=True)
                    yield pd.DataFrame(dict(zip(keys, key)) | {"cell": cell, "n": n})

        def choose(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            labels, *weight = shared.value[key[0]]
            pdf = pdf.sort_values("cell")
            place, label = np.divmod(pdf["cell"].to_numpy(), len(labels))
            feature, code = np.divmod(place, BINS)
            best = best_splits(np.zeros(len(pdf), np.int64), feature, code, label, pdf["n"].to_numpy(), weight, key[1])
            return best.assign(**dict(zip(keys, key)), pred=labels[best["pred"]])[[*keys, "pred", "feature", "code"]]

        cells = busy.select(*keys, "label", "codes").mapInPandas(count, f"{SID} string, min_leaf int, node string, cell long, n long")
        cells = cells.groupBy(*keys, "cell").agg(F.sum("n").alias("n"))
        splits = cells.groupBy(*keys).applyInPandas(choose, f"{SID} string, min_leaf int, node string, pred int, feature int, code int").checkpoint()
        value = F.conv(F.hex(F.substring("codes", F.col("feature") + 1, F.lit(1))), 16, 10).cast("int")
        # A large node without a split is a leaf: one row of it tells its prediction.
        step = F.when(F.col("feature") < 0, F.lit("leaf")).otherwise((value > F.col("code")).cast("int").cast("string"))
        down = F.concat("node", step)
        moved = busy.join(F.broadcast(splits), keys).select(*[c for c in busy.columns if c != "node"], down.alias("node"), "feature")
        waiting = moved.where("feature >= 0").drop("feature").checkpoint()
        test = test.join(F.broadcast(splits), keys, "left").select(
            *[c for c in test.columns if c not in ("node", "above")],
            F.when(F.col("pred").isNull(), F.col("node")).otherwise(down).alias("node"),
            F.when(F.col("pred").isNull(), F.col("above")).otherwise(F.concat("above", F.array("pred"))).alias("above"),
        ).checkpoint()


def threshold_tree(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    keys: list[str],
    features: list[str],
    cands: list[dict] = ({"max_depth": None, "min_samples_leaf": 1},),
    held_cells: int = HELD_CELLS,
) -> DataFrame:
    """Fit a tree per split and leaf minimum and predict its test rows with every candidate.

    Returns the keys, ``cand_ord``, ``screening_id`` and ``pred``. Depth limits are read off
    the unlimited tree. Features must not be null; splits without training rows predict nothing.
    """
    ship_package(spark)
    width = len(features)
    x = F.array(*[F.col(c).cast("double") for c in features]).alias("x")
    tr, te = with_sid(train, keys), with_sid(test, keys)
    cuts = spark.sparkContext.broadcast(thresholds(tr.select(SID, x), width))
    weights: dict[str, list] = {}
    for r in class_weights(tr).orderBy("label").collect():
        weights.setdefault(r[SID], []).append((r["label"], r["cw_num"], r["cw_den"]))
    weights = {sid: [np.array(c) for c in zip(*rows)] for sid, rows in weights.items()}
    minima = sorted({int(c.get("min_samples_leaf", 1)) for c in cands})
    each = [F.explode(F.array(*map(F.lit, minima))).alias("min_leaf"), F.lit("").alias("node")]
    rows = _coded(tr.select(SID, "label", x), cuts, width, {SID: "string", "label": "int"}).select("*", *each)
    asked = _coded(te.select(SID, "screening_id", x), cuts, width, {SID: "string", "screening_id": "long"}).select("*", *each, F.array().cast("array<int>").alias("above"))
    rows, asked = _split_large_nodes(rows.checkpoint(), asked.checkpoint(), weights, width, max(1, held_cells // width))
    wanted = [(i, int(c.get("min_samples_leaf", 1)), _depth(c)) for i, c in enumerate(cands, 1)]
    shared = spark.sparkContext.broadcast(weights)

    def finish(key: tuple, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked):
            above = np.vstack(asked["above"].to_numpy()).T if len(asked["above"].iloc[0]) else []
            by_depth = list(above)
            if len(own):
                labels, *weight = shared.value[key[0]]
                tree = grow(_bytes(own["codes"], width), np.searchsorted(labels, own["label"]), weight, key[1])
                by_depth += [labels[p] for p in predictions_by_depth(tree, _bytes(asked["codes"], width))]
            for i, least, limit in wanted:
                if least == key[1]:
                    pred = by_depth[-1 if limit is None else min(limit, len(by_depth) - 1)]
                    out.append(pd.DataFrame({SID: key[0], CAND: i, "screening_id": asked["screening_id"], "pred": pred}))
        return pd.concat(out) if out else pd.DataFrame(columns=[SID, CAND, "screening_id", "pred"])

    by = [SID, "min_leaf", "node"]
    pairs = spread_groups(rows, *by).groupBy(*by).cogroup(spread_groups(asked, *by).groupBy(*by))
    pred = pairs.applyInPandas(finish, f"{SID} string, {CAND} int, screening_id long, pred int")
    return pred.join(F.broadcast(te.select(SID, *keys).distinct()), SID).select(*keys, CAND, "screening_id", "pred")
