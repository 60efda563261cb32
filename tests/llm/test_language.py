"""The recurrent network and language identification."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from foldwise.llm import gru, language
from foldwise.llm.queries import document_languages


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in gru.start_weights(3, hidden=4).items()}
    data, running, labels = rng.integers(0, 9, (5, 6)).astype(np.uint8), [6, 6, 5, 3, 2], rng.integers(0, 3, 6)
    _, grads = gru.gradients(weights, data, running, labels)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        losses = []
        for step in (1e-2, -2e-2):
            weights[name][at] += step
            losses.append(gru.gradients(weights, data, running, labels)[0])
        weights[name][at] += 1e-2
        assert abs((losses[0] - losses[1]) / 2e-2 - g[at]) < 2e-3 + 0.02 * abs(g[at]), name


def test_held_out_accuracy(spark, mid_dir):
    truth = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "lang")
    got = document_languages(spark, mid_dir).join(truth, "doc_id").where("held_out and lang is not null").toPandas()
    assert len(got) > 100
    assert (got.lang == got.lang_pred).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog " * 9, "en"), (2, "der Hund und die Katze " * 9, "de"), (3, None, "en"), (4, "", None), (5, "12 34 !", "en"), (None, "the dog " * 40_000, None), (6, "x", None)]
    rows += [(10 + i, t, lang) for i in range(9) for _, t, lang in rows[:2]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    got = language.identify(docs, language.learn(docs))
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    by_id = {r.doc_id: r.lang_pred for r in got.collect()}
    assert [by_id[i] for i in (1, 2, 3, 4, 5, None)] == ["en", "de", "und", "und", "und", "en"]
    assert by_id[6] in ("en", "de")
    nothing = docs.limit(0)
    assert language.identify(docs, language.learn(nothing)).where("lang_pred != 'und'").isEmpty()
    assert language.identify(nothing, language.learn(nothing)).count() == 0


def test_copies_do_not_crowd_out_the_sample(spark, monkeypatch):
    # Made-up texts; the copied one is the first that a draw by hash takes.
    texts = spark.range(2000).select(F.concat(F.lit("copied text "), "id").alias("text"))
    copied = texts.orderBy(F.pmod(F.xxhash64("text"), F.lit(1 << 30))).first().text
    rows = [("aa", copied)] * 3000 + [(lang, f"{lang} text {i}") for lang in ("aa", "bb") for i in range(60)]
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string")
    seen = {}
    monkeypatch.setattr(language.gru, "train", lambda data, labels, n: seen.update(data=data, labels=labels) or {})
    assert language.learn(docs, sample=20)[0] == ["aa", "bb"]
    for k in (0, 1):
        windows = {bytes(c) for c in seen["data"][:, seen["labels"] == k].T}
        assert len(windows) > 15
