"""Backward elimination of test items, judged by trees on held-out rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.common import spread_groups
from foldwise.models.threshold_tree import grow, predictions_by_depth
from foldwise.operators import metrics
from foldwise.session import ship_package


def _scores(rows: DataFrame, sets: dict[str, list[list[int]]]) -> dict[tuple[str, int], float]:
    """Mean macro F1 over folds of every item set of every target, in one job."""
    table = rows.sparkSession.sparkContext.broadcast(sets)

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        target, fold, nth = key
        X, n = np.vstack(part["x"].to_numpy()).astype(np.int64)[:, table.value[target][nth]], part["n"].to_numpy()
        held = part["fold"].to_numpy() == fold
        labels, label = np.unique(part["label"][~held], return_inverse=True)
        support = np.bincount(label, n[~held])
        weight = np.full(len(labels), support.sum()), len(labels) * support
        pred = predictions_by_depth(grow(X[~held], label, weight, 1, n[~held]), X[held])[-1]
        return pd.DataFrame({"target": target, "fold": fold, "nth": nth, "label": part["label"][held], "pred": labels[pred], "n": n[held]})

    folds = rows.select("target", F.col("fold").alias("held")).distinct()
    tried = rows.sparkSession.createDataFrame([(t, i) for t, s in sets.items() for i in range(len(s))], "target string, nth int")
    dealt = rows.join(F.broadcast(folds), "target").join(F.broadcast(tried), "target")
    pred = spread_groups(dealt, "target", "held", "nth").groupBy("target", "held", "nth").applyInPandas(run, "target string, fold int, nth int, label int, pred int, n long")
    means = metrics.fold_metrics(pred, ["target", "nth"], "fold", "n").groupBy("target", "nth").agg(F.avg("f1_macro").alias("f1"))
    return {(r["target"], r["nth"]): r["f1"] for r in means.collect()}


def eliminate(spark: SparkSession, split: DataFrame, items: list[str]) -> DataFrame:
    """Drop items one by one, each time the one whose loss leaves the highest score.

    ``split`` has target, fold, label and the pass/fail items. The score of a set is the
    mean over folds of the macro F1 of an unlimited tree trained on the other folds; scores
    are compared after rounding to 9 decimals, ties drop the later item. All removals of a
    step are scored in one job over the distinct answer patterns. Returns target, n_items,
    dropped_item (null for the whole set), items and f1_macro_mean.
    """
    ship_package(spark)
    x = F.array(*[F.col(c).cast("int") for c in items])
    rows = split.groupBy("target", "fold", "label", x.alias("x")).agg(F.count("*").alias("n")).checkpoint()
    left = {r["target"]: list(range(len(items))) for r in rows.select("target").distinct().collect()}
    found = [(t, len(items), None, ", ".join(items), f1) for (t, _), f1 in _scores(rows, {t: [own] for t, own in left.items()}).items()]
    for size in range(len(items) - 1, 0, -1):
        scores = _scores(rows, {t: [[i for i in own if i != gone] for gone in own] for t, own in left.items()})
        for target, own in left.items():
            nth = max(range(len(own)), key=lambda i: (round(scores[target, i], 9), i))
            gone = own.pop(nth)
            found.append((target, size, items[gone], ", ".join(items[i] for i in own), scores[target, nth]))
    return spark.createDataFrame(found, "target string, n_items int, dropped_item string, items string, f1_macro_mean double")
