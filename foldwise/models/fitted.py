"""Fitted models of all six kinds as rows of one table, and predictions from them.

A model belongs to a split (``_sid``) and consists of rows with a ``part``:

- ``center`` and ``scale``: statistics of the training items, in ``x``;
- ``only``: the one class of a split that has no other;
- ``prior``: ``value`` training rows of class ``label`` (baseline);
- ``head``: weights ``x`` and intercept ``value`` of a linear model; a positive score is
  for ``label``, else for ``versus``, or the highest one wins if that is null;
- ``machine`` and ``support``: width (in ``x``) and shift of the kernel machine of two
  classes, and each of its weighted training patterns;
- ``cube`` and ``ends``: in place of ``support``, the weights of all patterns of a large
  machine on pass/fail items, and the lowest and highest value of each item;
- ``node``: tree node ``n`` that predicts ``label`` and asks item ``versus``;
- ``row``: training row ``n`` with its scaled items, for nearest neighbours.

Settings are given per split, as read from a parameter text by :func:`read_settings`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models import dummy, kernel, knn, linear, newton, tree
from foldwise.models.common import SID, class_weights, compressed, feature_vector, scaling_stats, split_labels, spread_groups, with_sid
from foldwise.session import ship_package

MODEL_SCHEMA = f"{SID} string, part string, n long, label int, versus int, x array<double>, value double"
COLUMNS = [c.split()[0] for c in MODEL_SCHEMA.split(", ")]


def read_settings(text: str) -> dict:
    """Settings of a parameter text such as ``C=1, gamma=scale``; ``None`` is no limit."""
    def value(v: str):
        try:
            return None if v == "None" else int(v) if v.isdigit() else float(v)
        except ValueError:
            return v

    return {} if text == "default" else {k: value(v) for k, v in (pair.split("=", 1) for pair in text.split(", "))}


def _rows(df: DataFrame, part: str, **columns) -> DataFrame:
    """Model rows of one part; columns not named are null."""
    types = dict(c.split() for c in MODEL_SCHEMA.split(", "))
    return df.select(SID, F.lit(part).alias("part"), *[columns.get(c, F.lit(None)).cast(types[c]).alias(c) for c in COLUMNS[2:]])


def _linear(spark: SparkSession, kind: str, data: DataFrame, labels: dict, width: int, settings: dict) -> DataFrame:
    models = []
    for sid, classes in labels.items():
        cost = float(settings[sid].get("C", 1.0))
        if kind == "logistic" and len(classes) > 1:
            models.append(newton.LinearModel(len(models), sid, classes, cost, "softmax" if len(classes) > 2 else "logistic", width))
        elif kind == "svm_linear":
            models += [newton.LinearModel(len(models) + i, sid, list(pair), cost, "hinge", width) for i, pair in enumerate(combinations(classes, 2))]
    heads = []
    for group in ([m for m in models if m.loss == loss] for loss in ("softmax", "logistic", "hinge")):
        for i, m in enumerate(group):
            m.model_id = i
        newton.fit(spark, data, group)
        for m in group:
            named = [(c, None) for c in m.classes] if m.loss == "softmax" else [tuple(m.classes[::-1] if m.loss == "logistic" else m.classes)]
            heads += [(m.sid, "head", None, a, b, p[:-1].tolist(), float(p[-1])) for (a, b), p in zip(named, m.params.reshape(len(named), width + 1))]
    return spark.createDataFrame(heads, MODEL_SCHEMA)


def _machines(spark: SparkSession, data: DataFrame, labels: dict, widths: dict, settings: dict) -> DataFrame:
    """Kernel machines, each pair of classes in a task of its own."""
    pairs = spark.createDataFrame([(sid, a, b) for sid, classes in labels.items() for a, b in combinations(classes, 2)], f"{SID} string, a int, b int")

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        sid, a, b = key
        X, cost = np.vstack(part["x"].to_numpy()), float(settings[sid].get("C", 1.0)) * part["w"].to_numpy()
        sign = np.where(part["label"] == a, 1.0, -1.0)
        if len(X) > kernel.CUBE_ROWS and kernel.PatternCube.fits(X):
            cube = kernel.PatternCube(X, widths[sid])
            weights, shift = cube.solve(cube.places(X), sign, cost)
            ends = np.concatenate([cube.low, cube.high]).tolist()
            return pd.DataFrame([(sid, part, None, a, b, x, v) for part, x, v in (("ends", ends, None), ("cube", weights.tolist(), None), ("machine", [widths[sid]], shift))], columns=COLUMNS)
        beta, shift = kernel.solve(kernel.gaussian(X, X, widths[sid]), sign, cost)
        used = [(sid, "support", None, a, b, x.tolist(), v) for x, v in zip(X, beta.tolist()) if v]
        return pd.DataFrame([*used, (sid, "machine", None, a, b, [widths[sid]], shift)], columns=COLUMNS)

    dealt = data.join(F.broadcast(pairs), SID).where("label = a or label = b").select(SID, "a", "b", "label", "x", "w")
    return spread_groups(dealt, SID, "a", "b").groupBy(SID, "a", "b").applyInPandas(run, MODEL_SCHEMA)


def fit(spark: SparkSession, kind: str, train: DataFrame, keys: list[str], features: list[str], settings: dict[str, dict]) -> DataFrame:
    """Fit one model of a kind per split; ``settings`` has an entry for each split to fit.

    ``train`` has the keys, screening_id, label and the features. Each kind follows the
    rules of its classifier, with scaling and class weights from the split's own rows.
    """
    ship_package(spark)
    rows = with_sid(train, keys).where(F.col(SID).isin(list(settings)))
    if kind == "dummy":
        return _rows(rows.groupBy(SID, "label").count(), "prior", label=F.col("label"), value=F.col("count"))
    if kind == "tree":
        data = compressed(feature_vector(rows, features, None), class_weights(rows)).withColumnRenamed(SID, tree.TREE)
        least = spark.createDataFrame([(sid, int(s.get("min_samples_leaf") or 1)) for sid, s in settings.items()], f"{tree.TREE} string, min_leaf int")
        limits = spark.createDataFrame([(sid, s.get("max_depth")) for sid, s in settings.items()], f"{SID} string, _limit int")
        nodes = tree.grow(spark, data, len(features), least).withColumnRenamed(tree.TREE, SID).join(F.broadcast(limits), SID)
        nodes = nodes.where(F.col("_limit").isNull() | (F.col("depth") <= F.col("_limit")))
        asked = F.when(F.col("_limit").isNull() | (F.col("depth") < F.col("_limit")), F.col("split"))
        return _rows(nodes, "node", n=F.col("node_id"), label=F.col("pred"), versus=asked)
    stats = scaling_stats(rows, features).checkpoint()
    scaled = feature_vector(rows, features, stats)
    shared = _rows(stats, "center", x=F.col("_center")).unionByName(_rows(stats, "scale", x=F.col("_scale")))
    if kind == "knn":
        k_max = max(int(s.get("n_neighbors", 5)) for s in settings.values())
        patterns = knn.training_patterns(scaled.select(SID, "screening_id", "label", "x", F.xxhash64("x").alias("qkey")), k_max)
        each = patterns.select(SID, "x", F.explode(F.arrays_zip("ids", "labels")).alias("r"))
        return shared.unionByName(_rows(each, "row", n=F.col("r.ids"), label=F.col("r.labels"), x=F.col("x")))
    data, labels = compressed(scaled, class_weights(rows)).checkpoint(), split_labels(rows)
    lone = spark.createDataFrame([(sid, c[0]) for sid, c in labels.items() if len(c) == 1], f"{SID} string, label int")
    shared = shared.unionByName(_rows(lone, "only", label=F.col("label")))
    if kind == "svm_rbf":
        varied = {r[SID]: sum(s != 1.0 for s in r["_scale"]) for r in stats.collect()}
        widths = {sid: linear._gamma_value(settings[sid].get("gamma", "scale"), varied[sid], len(features)) for sid in labels}
        return shared.unionByName(_machines(spark, data, labels, widths, settings))
    return shared.unionByName(_linear(spark, kind, data, labels, len(features), settings))


def _score(model: pd.DataFrame, X: np.ndarray) -> np.ndarray:
    """Labels that a linear model or the kernel machines of a split give to raw items."""
    part = {p: rows for p, rows in model.groupby("part")}
    if "only" in part:
        return np.full(len(X), part["only"]["label"].iloc[0])
    X = (X - part["center"]["x"].iloc[0]) / part["scale"]["x"].iloc[0]
    if "machine" in part:
        scores = []
        for (a, b), own in part["machine"].groupby(["label", "versus"]):
            of = lambda name: part[name][(part[name]["label"] == a) & (part[name]["versus"] == b)] if name in part else own[:0]
            held = of("support")
            near = np.zeros(len(X))
            if len(of("cube")):
                cube = kernel.PatternCube(of("ends")["x"].iloc[0].reshape(2, -1), own["x"].iloc[0][0])
                near = cube.scores(of("cube")["x"].iloc[0], X)
            elif len(held):
                support, weights = np.vstack(held["x"].to_numpy()), held["value"].to_numpy()
                for i in range(0, len(X), 512):  # bounds the memory of a block of kernel rows
                    near[i : i + 512] = kernel.gaussian(X[i : i + 512], support, own["x"].iloc[0][0]) @ weights
            scores.append(([int(a), int(b)], near + own["value"].iloc[0]))
        return newton.vote(scores)
    heads = part["head"].sort_values(["label", "versus"])
    scores = X @ np.vstack(heads["x"].to_numpy()).T + heads["value"].to_numpy()
    if heads["versus"].isna().any():
        return heads["label"].to_numpy()[scores.argmax(axis=1)]
    return newton.vote([([int(a), int(b)], s) for a, b, s in zip(heads["label"], heads["versus"], scores.T)])


def predict(spark: SparkSession, kind: str, model: DataFrame, test: DataFrame, keys: list[str], features: list[str], settings: dict[str, dict]) -> DataFrame:
    """Predictions of stored models: the keys, screening_id and ``pred``.

    ``model`` holds the rows of one kind that :func:`fit` made. Test rows of splits without
    a model are left out. Rows with equal items are predicted once, except by the baseline.
    """
    ship_package(spark)
    rows = with_sid(test, keys)
    if kind == "dummy":
        counts = model.where("part = 'prior'").select(SID, "label", F.col("value").cast("long").alias("n"))
        return dummy.draw(counts, rows).select(*keys, "screening_id", "pred")
    x = F.array(*[F.col(c).cast("double") for c in features])
    rows = rows.select(*keys, SID, "screening_id", x.alias("x"), F.xxhash64(x).alias("pattern"))
    asked = rows.select(SID, "pattern", "x").dropDuplicates([SID, "pattern"])
    if kind == "tree":
        nodes = model.select(F.col(SID).alias(tree.TREE), F.col("n").alias("node_id"), F.col("versus").alias("split"), F.col("label").alias("pred"))
        found = tree.route(asked.select(F.col(SID).alias(tree.TREE), F.col("pattern").alias("screening_id"), "x"), nodes)
        pred = found.select(F.col(tree.TREE).alias(SID), F.col("screening_id").alias("pattern"), "pred")
    elif kind == "knn":
        pred = _neighbours(model, asked, settings)
    else:

        def run(key: tuple, model: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            out = asked[[SID, "pattern"]] if len(model) else asked[[SID, "pattern"]].iloc[:0]
            return out.assign(pred=_score(model, np.vstack(asked["x"].to_numpy())) if len(out) else [])

        pred = model.groupBy(SID).cogroup(asked.groupBy(SID)).applyInPandas(run, f"{SID} string, pattern long, pred int")
    return rows.join(pred, [SID, "pattern"]).select(*keys, "screening_id", "pred")


def _neighbours(model: DataFrame, asked: DataFrame, settings: dict[str, dict]) -> DataFrame:
    """Votes of the stored rows nearest to each pattern, found through a pivot index."""
    k_max = max(int(s.get("n_neighbors", 5)) for s in settings.values())
    metrics = sorted({s.get("metric", "euclidean") for s in settings.values()})
    held = model.where("part = 'row'").select(SID, F.col("n").alias("screening_id"), "label", "x", F.xxhash64("x").alias("qkey"))
    index = knn.PivotIndex(knn.training_patterns(held, k_max).checkpoint(), metrics, k_max, knn.DEFAULT_BLOCK)
    of = lambda part: model.where(F.col("part") == part).select(SID, F.col("x").alias(part))
    scaled = F.transform(F.arrays_zip("x", "center", "scale"), lambda v: (v["x"] - v["center"]) / v["scale"])
    ready = asked.join(F.broadcast(of("center")), SID).join(F.broadcast(of("scale")), SID).select(SID, F.col("pattern").alias("qkey"), scaled.alias("x"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for (sid, metric), part in pdf.groupby([SID, "metric"], sort=False):
                own = settings[sid]
                if metric == own.get("metric", "euclidean"):
                    pred = knn.vote(*knn.neighbour_table(part, k_max), int(own.get("n_neighbors", 5)), own.get("weights", "uniform"))
                    yield pd.DataFrame({SID: sid, "pattern": part["qkey"], "pred": pred})

    near = index.nearest(ready.checkpoint(), metrics).select(SID, "metric", "qkey", F.col("near.dist").alias("dist"), F.col("near.nlabel").alias("nlabel"))
    return near.mapInPandas(run, f"{SID} string, pattern long, pred int")
