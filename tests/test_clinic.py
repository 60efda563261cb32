"""Rules, shorter tests and stored models for clinics."""

from __future__ import annotations

import numpy as np

from foldwise.operators.short_form import eliminate
from foldwise.plans import clinic, clinic_sql
from foldwise.plans.screening import labelled
from foldwise.sources.tables import ITEMS, Tables
from tests.conftest import assert_same_rows
from tests.test_threshold_tree import answer, plain_tree


def test_attainable_accuracy_matches_sql(spark, small_dir):
    assert_same_rows(clinic.attainable_accuracy(spark, small_dir), small_dir, clinic_sql.ATTAINABLE_ACCURACY_SQL)


def test_every_row_fits_one_rule_with_the_stated_support(spark, small_dir):
    rows = labelled(Tables(spark, small_dir), ["stage", "stage_r3"]).toPandas()
    rules = clinic.tree_rules(spark, small_dir).toPandas()
    for target, own in rows.groupby("target"):
        fits = np.zeros(len(own), dtype=int)
        for r in rules[rules.target == target].itertuples():
            held = np.ones(len(own), dtype=bool)
            for part in [] if r.rule == "any" else r.rule.split(" and "):
                item, value = part.split("=")
                held &= (own[item] == int(value)).to_numpy()
            fits += held
            assert held.sum() == r.support and abs((own["label"][held] == r.pred).mean() - r.confidence) < 1e-12
        assert (fits == 1).all()


def macro_f1(label, pred):
    scores = []
    for c in set(label) | set(pred):
        hit = sum(a == b == c for a, b in zip(label, pred))
        scores.append(2 * hit / (label.count(c) + pred.count(c)))
    return sum(scores) / len(scores)


def test_elimination_equals_a_plain_search(spark):
    rng = np.random.default_rng(13)
    X = rng.integers(0, 2, (120, 4))
    y = 1 + X[:, 0] + X[:, 1] * X[:, 2] + (rng.random(120) < 0.2)
    fold = np.arange(120) % 3 + 1
    names = ["a", "b", "c", "d"]

    def score(own):
        total = 0
        for f in (1, 2, 3):
            rows = [(tuple(x[own]), int(c)) for x, c in zip(X[fold != f], y[fold != f])]
            n = {c: sum(r[1] == c for r in rows) for c in {r[1] for r in rows}}
            tree = plain_tree(rows, {c: (len(rows), len(n) * k) for c, k in n.items()}, [[0.5]] * len(own), 1, None)
            total += macro_f1([int(c) for c in y[fold == f]], [answer(tree, x[own]) for x in X[fold == f]])
        return total / 3

    left, expected = [0, 1, 2, 3], [(4, None, "a, b, c, d", score([0, 1, 2, 3]))]
    while len(left) > 1:
        best = max(left, key=lambda gone: (round(score([i for i in left if i != gone]), 9), gone))
        left = [i for i in left if i != best]
        expected.append((len(left), names[best], ", ".join(names[i] for i in left), score(left)))
    table = spark.createDataFrame([("t", int(f), int(c), *map(float, x)) for f, c, x in zip(fold, y, X)], "target string, fold int, label int, a double, b double, c double, d double")
    got = sorted(eliminate(spark, table, names).collect(), key=lambda r: -r.n_items)
    assert [tuple(r)[1:4] for r in got] == [e[:3] for e in expected]
    assert np.allclose([r.f1_macro_mean for r in got], [e[3] for e in expected])


def test_models_never_stored_give_no_rows(spark, small_dir, tmp_path):
    rows = spark.createDataFrame([("stage", 1, 1, *[1.0] * 15)], "target string, screening_id long, label int, " + ", ".join(f"{c} double" for c in ITEMS))
    assert clinic.rescore_stored(spark, str(tmp_path), rows).count() == 0
