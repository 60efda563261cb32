"""The corpus pipeline: what each stage keeps and changes."""

from __future__ import annotations

import os

import corpus_pipeline
from foldwise.llm.common import written


def test_stages(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    sizes = [len(ids)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, mid_dir), "test")
        assert docs.columns == columns, name
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now <= ids and len(now) == docs.count()
        ids = now
        sizes.append(len(ids))
    assert sizes[1] == sizes[0] and sizes[4] == sizes[3] > 0.8 * sizes[0]
    assert docs.where("text rlike 'AKIA[A-Z0-9]{14}'").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_odd_rows(spark, small_dir):
    rows = [(None, None, None, None, None), (1, "", "en", "s", 0), (2, "a line\n" * 9, "en", "s", 1), (2, "a line\n" * 9, "en", "s", 1), (3, "a line\n" * 9, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = written(stage(spark, table, small_dir), "test")
        assert table.count() <= 3
