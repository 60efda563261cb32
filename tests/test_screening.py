"""Screening jobs agree with their reference SQL, and folds obey their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from foldwise.plans import screening, screening_sql
from tests.conftest import assert_same_rows, data_dir

JOBS = [
    "ingest_screenings",
    "dataset_quality",
    "prepare_xy",
    "class_distribution",
    "target_summary",
    "fold_plan",
    "stratified_folds",
    "plain_folds",
    "inner_folds",
    "interaction_features",
    "group_rare_classes",
    "standard_scale",
    "balanced_weights",
    "feature_correlation",
    "target_crosstab",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, mid_dir, name):
    df = getattr(screening, name)(spark, mid_dir)
    sql = getattr(screening_sql, f"{name.upper()}_SQL")
    assert_same_rows(df, mid_dir, sql)


@pytest.mark.parametrize("name", ["ingest_screenings", "dataset_quality", "feature_correlation", "class_distribution"])
def test_job_matches_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    df = getattr(screening, name)(spark, odd)
    assert_same_rows(df, odd, getattr(screening_sql, f"{name.upper()}_SQL"))


def test_ingest_reasons_and_rerun(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = screening.ingest_screenings(spark, small_dir, out)
    rows = {r["screening_id"]: r for r in first.collect()}
    again = {r["screening_id"]: r for r in screening.ingest_screenings(spark, small_dir, out).collect()}
    assert rows == again
    assert set(r["reason"] for r in rows.values()) <= {None, "item", "stage", "regroup"}
    curated = spark.read.parquet(f"{out}/curated")
    assert curated.count() == sum(1 for r in rows.values() if r["valid"])


def test_stratified_folds_balance(spark, mid_dir):
    folds = screening.stratified_folds(spark, mid_dir)
    labels = screening.prepare_xy(spark, mid_dir).select("screening_id", "target", "label")
    joined = folds.join(labels, ["screening_id", "target"])
    per_class = joined.groupBy("target", "label", "fold").count()
    gaps = per_class.groupBy("target", "label").agg((F.max("count") - F.min("count")).alias("gap"))
    assert gaps.agg(F.max("gap")).first()[0] <= 1
    overall = joined.groupBy("target", "fold").count().groupBy("target").agg(
        (F.max("count") - F.min("count")).alias("gap")
    )
    assert overall.agg(F.max("gap")).first()[0] <= 1
    assert joined.groupBy("screening_id", "target").count().where("count > 1").count() == 0


def test_schema_check_reports_missing(spark, small_dir, tmp_path):
    src = spark.read.parquet(f"{small_dir}/screenings.parquet").drop("t_day", "stage_r5")
    path = str(tmp_path / "partial")
    src.write.parquet(path)
    with pytest.raises(ValueError, match="t_day, stage_r5"):
        screening.schema_check(spark, small_dir, path, "parquet")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        screening.schema_check(spark, small_dir, str(tmp_path / "nowhere"), "parquet")
    rep = screening.schema_check(spark, small_dir).collect()
    assert len(rep) == 22 and all(r["present"] for r in rep)


def test_rare_class_grouping_fixture(spark):
    from foldwise.operators.features import group_rare_classes

    supports = {1: 149, 2: 500, 3: 298, 4: 108, 5: 42, 6: 20, 7: 2}
    rows = [(i, lab) for lab, n in supports.items() for i in range(n)]
    df = spark.createDataFrame(rows, "screening_id long, label int")
    out = group_rare_classes(df, 50).groupBy("grouped_label").count().collect()
    assert {r["grouped_label"]: r["count"] for r in out} == {1: 149, 2: 500, 3: 298, 4: 108, 8: 64}


def test_scale_and_weights_fixture(spark):
    from foldwise.operators.features import balanced_weights, standard_scale

    rows = [("t", i, 1 if i < 3 else 2, 2, float(i % 2), 1.0) for i in range(4)] + [
        ("t", 10 + i, 1, 1, 0.0, 1.0) for i in range(2)
    ]
    df = spark.createDataFrame(rows, "target string, screening_id long, label int, fold int, a double, b double")
    w = {r["label"]: r["weight"] for r in balanced_weights(df).where("fold = 1").collect()}
    assert w[1] == pytest.approx(4 / (2 * 3)) and w[2] == pytest.approx(2.0)
    s = {r["item"]: (r["center"], r["scale"]) for r in standard_scale(df, ["a", "b"]).where("fold = 1").collect()}
    assert s["a"] == (0.5, 0.5) and s["b"] == (1.0, 1.0)
