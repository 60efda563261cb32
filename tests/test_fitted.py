"""Stored models of every kind predict what their classifiers predict."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.models import fitted

NAMES = list("abcde")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(12)
    X = rng.integers(0, 2, (240, 5))
    y = 1 + X[:, 0] + X[:, 1] * X[:, 2] + (rng.random(240) < 0.15)
    split = np.where(np.arange(240) < 160, "three", "two")
    y = np.where(split == "two", 1 + (y > 1), y)
    data = [(str(k), i, int(c), *map(float, x)) for i, (k, x, c) in enumerate(zip(split, X, y))] + [("one", 900 + i, 5, *map(float, X[i])) for i in range(9)]
    table = spark.createDataFrame(data, "k string, screening_id long, label int, " + ", ".join(f"{c} double" for c in NAMES)).cache()
    return table.where("screening_id % 3 > 0"), table.where("screening_id % 3 = 0").drop("label")


def test_settings_are_read_from_their_text():
    assert fitted.read_settings("default") == {}
    assert fitted.read_settings("C=0.1, gamma=scale") == {"C": 0.1, "gamma": "scale"}
    assert fitted.read_settings("max_depth=None, min_samples_leaf=5") == {"max_depth": None, "min_samples_leaf": 5}
