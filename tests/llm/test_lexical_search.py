"""Ranked lexical search against a score of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from foldwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in sorted({(i, t) for i, t in items if t is not None}, key=str):
        found = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(found, key=lambda f: f[:3])[:k], 1)]
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


# Invented texts: nulls, empty ones, a very long one, copies, and terms in odd letters.
WORDS = ["the", "of", "Apple", "apple", "É", "é", "x1", "日本", "river", "stone", "a-b", "k\x00q"]


def made_up(seed, n, size):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, rng.integers(0, size), p=np.arange(12, 0, -1) / 78)) for _ in range(n)]


def test_equals_a_score_of_every_document(spark, monkeypatch):
    docs = list(enumerate(made_up(1, 150, 30))) + [(200 + i, "river stone apple") for i in range(60)]
    docs += [(None, "river river"), (300, None), (301, ""), (302, " ,; "), (303, "apple " * 50000), (200, "river stone apple")]
    items = list(enumerate(made_up(2, 25, 12))) + [(50, None), (51, ""), (52, "unseen"), (53, "river"), (53, "river"), (53, "stone stone"), (None, "apple")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    expected = sorted(brute_force(docs, items, 20), key=str)
    assert rows(lexical_search.search(table, asked)) == expected
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 300)
    assert rows(lexical_search.search(table, asked)) == expected


def test_blocks_and_openings_of_any_size_give_the_same_columns(monkeypatch):
    rng = np.random.default_rng(3)
    grid = rng.integers(0, 9, (37, 300)) * (rng.random((37, 300)) < 0.3)
    row, column = np.nonzero(grid)
    tree = lexical_search.Quadtree(row, column, grid[row, column], *grid.shape)
    for opened in (1, 7, 256):
        monkeypatch.setattr(lexical_search, "OPENED", opened)
        for _ in range(20):
            asked = np.unique(rng.integers(0, 37, 8))
            weights = rng.integers(0, 4, len(asked))
            sums = weights @ grid[asked]
            best = [c for c in np.lexsort((np.arange(300), -sums))[:10] if sums[c] > 0]
            columns, scores = tree.best_columns(asked, weights, 10)
            assert columns.tolist() == best and scores.tolist() == sums[best].tolist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
