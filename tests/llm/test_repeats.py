"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from foldwise.llm import repeats


def brute_force(rows, window):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - window + 1) if i is not None and first[tuple(words[k : k + window])] < i for j in range(window)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.mark.parametrize("largest", [10_000, 1])
def test_equals_a_plain_search(spark, monkeypatch, largest):
    monkeypatch.setattr(repeats, "LARGEST", largest)
    monkeypatch.setattr(repeats, "GROUP", 20)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["é", "\xa0x", "A"]
    passages = [[rng.choice(words) for _ in range(rng.choice([49, 50, 51, 90, 200]))] for _ in range(6)]
    rows = []
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [rng.choice(words) for _ in range(rng.randrange(80))] for _ in range(4)]
        text = rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)
        rows.append((rng.randrange(10_000), text))
    rows += rows[:3] + [(5, rows[9][1]), (10_001, rows[9][1]), (10_002, None), (10_003, ""), (None, rows[9][1]), (10_004, "same " * 300), (10_005, "same " * 120), (10_006, "ab cd " * 20_000), (10_007, "ab cd " * 20_000)]
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in rows], "doc_id long, text string, code int, runs int")
    got = repeats.remove_repeats(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute_force(rows, 50), key=repr)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
