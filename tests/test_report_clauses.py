"""Single rules of the reports, with expected values written by hand."""

from __future__ import annotations

import pytest

from foldwise.operators import features, metrics
from foldwise.plans import logged_run
from foldwise.sources.tables import MODEL_ORDER


def test_class_without_rows_of_a_model_is_reported(spark):
    # Model "tree" has no row left of class 2, which only "knn" scored.
    rows = [("base", "stage", "knn", 1, 1, 1), ("base", "stage", "knn", 1, 2, 2), ("base", "stage", "tree", 1, 1, 1)]
    preds = spark.createDataFrame(rows, "variant string, target string, model_key string, fold int, label int, pred int")
    report = {r.row_name: r for r in metrics.class_report(preds).where("model_key = 'tree'").collect()}
    assert (report["2"].precision, report["2"].recall, report["2"].f1, report["2"].support) == (0, 0, 0, 0)
    assert report["macro avg"].f1 == 0.5 and report["weighted avg"].f1 == 1.0


def test_only_targets_can_be_stacked(spark):
    with pytest.raises(ValueError, match="t_day"):
        features.prepare_xy(spark.createDataFrame([(1, 1.0)], "screening_id long, t_day double"), ["t_day"])


def test_significance_report_writes_pairs_and_matrices(spark, small_dir, tmp_path):
    pairs = logged_run.significance_report(spark, small_dir, str(tmp_path))
    read = lambda name: spark.read.option("header", "true").csv(f"{tmp_path}/{name}")
    assert read("pairs").count() == pairs.count()
    matrices = read("matrices")
    assert set(MODEL_ORDER) < set(matrices.columns)
    assert {r["count"] for r in matrices.groupBy("variant", "target", "test").count().collect()} == {6}
