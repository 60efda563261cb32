"""Study-level jobs: nested cross-validation, resume, learning curves (laws on small tables)."""

from __future__ import annotations

from pyspark.sql import functions as F

from foldwise.plans import experiment


def test_nested_cv_predicts_every_row_once_and_resumes(spark, small_dir, tmp_path):
    out = str(tmp_path / "study")
    run = experiment.run_study(spark, small_dir, out, targets=["stage_r3"], models=["dummy", "knn"])
    preds = spark.read.parquet(f"{run}/fold_predictions.parquet")
    curated = spark.read.parquet(f"{run}/curated").count()
    per_model = preds.groupBy("model_key").agg(F.count("*").alias("n"), F.countDistinct("screening_id").alias("d"))
    for r in per_model.collect():
        assert r["n"] == r["d"] == curated
    train_labels = preds.select("pred").distinct().collect()
    assert {r["pred"] for r in train_labels} <= {1, 3}
    rows = experiment.study_rows(spark, run).collect()
    assert all(0 <= r["icn"] <= 1 and 0 <= r["f1_macro_mean"] <= 1 for r in rows)
    # a rerun with the same input and parameters reuses every stored result
    again = experiment.run_study(spark, small_dir, out, targets=["stage_r3"], models=["dummy", "knn"])
    assert again == run
    assert sorted(experiment.study_rows(spark, again).collect()) == sorted(rows)
