"""Treatments of unequal classes: class sizes, where new rows lie, and the study on top."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.models.common import class_weights, with_sid
from foldwise.plans.imbalance import imbalance_study

KEYS, FEATURES = ["target"], ["f0", "f1", "f2"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: a large class, a small one of spread points, one with copies, and a lone row."""
    rng = np.random.default_rng(3)
    labels = [1] * 60 + [2] * 9 + [3] * 8 + [4]
    points = rng.normal(size=(len(labels), 3)).round(3)
    points[69:76] = points[69]
    data = [(t, i, c, *map(float, p)) for t in ("a", "b") for i, (c, p) in enumerate(zip(labels, points)) if t == "a" or c < 3]
    return spark.createDataFrame(data, "target string, screening_id long, label int, f0 double, f1 double, f2 double").checkpoint()


def _sizes(df):
    return {(r["target"], r["label"]): r["count"] for r in df.groupBy("target", "label").count().collect()}


def test_weights_can_be_switched_off_per_split(rows):
    got = class_weights(with_sid(rows.withColumn("class_weighted", F.col("target") == "a"), KEYS)).collect()
    assert {r["cw"] for r in got if r["_sid"] == "b"} == {1.0}
    assert {r["label"]: r["cw"] for r in got if r["_sid"] == "a"}[4] == 78 / 4
