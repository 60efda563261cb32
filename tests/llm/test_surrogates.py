"""Surrogates for personal data: form, distinctness and coreference."""

from __future__ import annotations

import re

from foldwise.llm import surrogates

# Invented people, numbers and addresses.
ROWS = [
    (1, "Write to ann.lee7@mail.example.org or +1 (988) 555-2485. Mrs Ann Lee agrees."),
    (2, "ANN.LEE7@mail.example.org, Mr Bob Lee, Mrs LEE and 4041894974608795."),
    (3, "Card 4041-8949-7460-8795 from 42.144.35.254. Г-жа Анна Петрова."),
    (4, "No personal data in 2024, version 1.2.3 or 12.5 %."),
    (5, None),
    (6, ""),
    (None, "bob@x.org"),
    (7, "bob@x.org " * 2000),
    (8, "123-45-6789 988-555-2485"),
    (8, "123-45-6789 988-555-2485"),
]


def test_surrogates_keep_form_and_links(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, entity string, row int")
    out = surrogates.replace_personal_data(docs, "a key for this test")
    assert out.columns == ["doc_id", "entity", "row", "text", "n_replaced"]
    got = out.collect()
    assert len(got) == len(ROWS)
    text = {r.doc_id: r.text for r in got}
    assert [text[4], text[5], text[6]] == [ROWS[3][1], None, ""]
    m = re.fullmatch(r"Write to ([a-z]{3}\.[a-z]{3}\d@\w+\.example\.com) or \+1 \((\d{3})\) (\d{3}-\d{4})\. Mrs (\w+na) (\w+) agrees\.", text[1])
    assert m, text[1]
    n = re.fullmatch(r"(\S+), Mr (\w+n) (\w+), Mrs ([A-Z]+) and (4\d{15})\.", text[2])
    assert n, text[2]
    assert n[1] == m[1] and n[3] == m[5] and n[4] == m[5].upper()
    c = re.fullmatch(r"Card (4\d{3}-\d{4}-\d{4}-\d{4}) from \d+\.\d+\.\d+\.\d+\. Г-жа ([А-Я][а-я]+на) ([А-Я][а-я]+)\.", text[3])
    assert c and c[1].replace("-", "") == n[5]
    assert text[7] == (text[None] + " ") * 2000 and text[None] != "bob@x.org"
    assert all(real not in (t or "").lower() for t in text.values() for real in ("ann", "bob@", "988", "42.144", "4041"))


def test_names_are_replaced_without_a_form_of_address_too(spark):
    # Invented people.
    rows = [
        (1, "Ann came. Mrs Ann Lee agreed. Ann Lee signed; LEE's car, Leeds and Annie stay. Write to Ann Lee@mail.example.org."),
        (2, "Ann Lee is not introduced here. Call 988-555-2485."),
        (3, "Mr Lee Smith met Mrs Lee's son. Lee Smith and Lee left."),
        (4, "Г-жа Анна Петрова. Анна Петрова и Петрова."),
    ]
    out = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "a key for this test").collect()
    text = {r.doc_id: r.text for r in out}
    m = re.fullmatch(r"(\w+) came\. Mrs (\w+) (\w+) agreed\. (\w+) (\w+) signed; ([A-Z]+)'s car, Leeds and Annie stay\. Write to (\w+) \w+@\w+\.example\.com\.", text[1])
    assert m, text[1]
    assert m[1] == m[2] == m[4] == m[7] != "Ann" and m[3] == m[5] == m[6].capitalize() != "Lee"
    assert text[2].startswith("Ann Lee is not introduced here.")
    n = re.fullmatch(r"Mr (\w+) (\w+) met Mrs (\w+)'s son\. (\w+) (\w+) and (\w+) left\.", text[3])
    assert n, text[3]
    assert n[1] == n[4] != "Lee" and n[2] == n[5] != "Smith" and n[3] == n[6] == m[3]
    c = re.fullmatch(r"Г-жа (\w+) (\w+)\. (\w+) (\w+) и (\w+)\.", text[4])
    assert c and c[1] == c[3] != "Анна" and c[2] == c[4] == c[5] != "Петрова"
    assert {r.doc_id: r.n_replaced for r in out} == {1: 6, 2: 1, 3: 4, 4: 3}


def test_collisions_are_drawn_again(spark, monkeypatch):
    draw = surrogates.draw
    # The first two draws give everyone the same surrogate.
    monkeypatch.setattr(surrogates, "draw", lambda e, a, k: surrogates.F.when(a < 2, "same").otherwise(draw(e, a, k)))
    found = spark.createDataFrame([(f"surname:latin:name{i}",) for i in range(300)], "entity string")
    rows = surrogates.surrogate_table(found, "k").collect()
    assert len({r.surrogate for r in rows}) == 300


def test_texts_whose_matches_name_nobody_stay(spark):
    rows = [(1, "Smith Mr Smith Mr"), (2, "Mr Smith left.")]
    out = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    text = {r.doc_id: r.text for r in out}
    assert set(text) == {1, 2} and text[1] == rows[0][1] and "Smith" not in text[2]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert surrogates.replace_personal_data(docs, "k").count() == 0
