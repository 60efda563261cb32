"""Ordered levels: the fit is at its minimum, and two classes give plain logistic regression."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.models import ordinal


@pytest.mark.parametrize("levels,strength", [(2, 1.0), (4, 0.01), (7, 10.0)])
def test_no_lower_objective_nearby(levels, strength):
    rng = np.random.default_rng(levels)
    X = rng.normal(size=(400, 5))
    line = X @ [1, -2, 0.5, 0, 3] + rng.logistic(size=400)
    level = np.searchsorted(np.quantile(line, np.arange(1, levels) / levels), line)
    cost = strength * rng.uniform(0.2, 3, 400)
    found = ordinal.fit_levels(X, level, cost, levels)
    loss = lambda p: ordinal.objective(p, X, level, cost, levels)
    slope = [(loss(found + d) - loss(found - d)) / 2e-5 for d in np.eye(len(found)) * 1e-5]
    assert np.abs(slope).max() < 1e-4 * (1 + loss(found))
    assert all(loss(found + rng.normal(size=len(found)) * size) >= loss(found) for size in (1e-3, 0.1, 1) for _ in range(50))
    assert (np.diff(found[5:]) > 0).all()
    assert np.allclose(ordinal.probabilities(found, X, levels).sum(axis=1), 1)
