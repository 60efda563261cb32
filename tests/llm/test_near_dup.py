"""Near-duplicate groups against comparing all pairs of full sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from foldwise.llm import graph, near_dup


def brute_force(rows, size):
    sets = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[root(i)] = root(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            low[root(i)] = min(doc, low.get(root(i), doc))
    return [(doc, len(sets[i]), low.get(root(i))) for i, (doc, _) in enumerate(rows)]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 3, 12])):
            # Each copy changes the one before, so ends of a chain may differ much.
            if rng.random() < 0.8:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) * 7 % 1000, rng.choice([" ", "\n"]).join(text).upper() if rng.random() < 0.3 else " ".join(text)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "One"), (2005, "é É"), (None, "one"), (None, "alone here"), (2006, "a b " * 9000), (2006, "a b " * 9000), (2007, "B a " * 9000)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, class int, code int")
    got = near_dup.near_duplicates(docs, shingle=size).collect()
    assert sorted([(r.doc_id, r.n_shingles, r.component_id) for r in got], key=repr) == sorted(brute_force(rows, size), key=repr)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_many_copies_of_one_text(spark):
    rng = random.Random(7)
    text = [f"w{i}" for i in range(90)]
    rows = [(0, " ".join(text))]
    for i in range(1, 250):
        # Some copies are linked with the first text, some only with each other.
        copy = list(text) if i % 3 else rows[rng.randrange(len(rows))][1].split()
        for _ in range(rng.randrange(1, 9)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choice([[], [f"x{rng.randrange(300)}"]])
        rows.append((i, " ".join(copy)))
    got = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(brute_force(rows, 2))
    assert 10 < sum(r.kept for r in got) < 200


def test_bitmaps_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    for size in (0, 1, 40, 700, 9000):
        pool = rng.integers(0, 2**64, size + size // 4 + 1, dtype=np.uint64)
        a, b = pool[:size], pool[size // 4 :]
        bits = int(np.bitwise_count(near_dup.parity(a) ^ near_dup.parity(b)).sum())
        assert bits <= len(np.setxor1d(a, b))


def test_empty_table(spark):
    assert near_dup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(map(tuple, graph.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 160)}
