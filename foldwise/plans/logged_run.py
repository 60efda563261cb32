"""Jobs over the logs of a scoring run: out-of-fold predictions, inner tuning
scores and stored linear models.

Each job takes a Spark session and the folder holding the tables and returns
its result DataFrame. They share one reading of the predictions: exact
repeats counted once and failed (null) predictions dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import diagnostics, inference, metrics, ranking, selection
from foldwise.operators.folds import fold_balance_audit as _fold_balance_audit
from foldwise.session import job_dir
from foldwise.sinks import reports
from foldwise.sources.tables import Tables

GROUP = metrics.GROUP


def _preds(t: Tables) -> DataFrame:
    return metrics.logged_predictions(t.fold_predictions)


def _winners(t: Tables) -> DataFrame:
    return selection.tuning_selection(t.tuning_log)


def _summary(t: Tables) -> DataFrame:
    """cv_summary with icn_raw, stability and icn, per (variant, target, model_key)."""
    return metrics.icn_normalized(metrics.cv_summary(_preds(t), _winners(t)))


def fold_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Are a logged run's folds consistent across models and balanced per class?"""
    return _fold_balance_audit(Tables(spark, folder).fold_predictions)


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    fm = metrics.fold_metrics(_preds(Tables(spark, folder)))
    return fm.select(
        *GROUP, "fold", F.col("n_rows").cast("bigint"), "accuracy", "balanced_accuracy",
        "precision_macro", "recall_macro", "f1_macro",
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(_preds(Tables(spark, folder)))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.class_report(_preds(Tables(spark, folder)))


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return metrics.cv_summary(_preds(t), _winners(t))


def tuning_selection(spark: SparkSession, folder: str) -> DataFrame:
    return _winners(Tables(spark, folder))


def candidate_grid(spark: SparkSession, folder: str) -> DataFrame:
    return selection.candidate_grid(Tables(spark, folder).model_grid).drop("params")


def selection_bias(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return metrics.selection_bias(metrics.fold_metrics(_preds(t)), _winners(t))


def icn_raw(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(Tables(spark, folder)).select(*GROUP, "icn_raw")


def icn_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(Tables(spark, folder)).select(*GROUP, "stability", "icn")


def best_params_mode(spark: SparkSession, folder: str) -> DataFrame:
    return selection.best_params_mode(_winners(Tables(spark, folder)))


def param_stability(spark: SparkSession, folder: str) -> DataFrame:
    return selection.param_stability(_winners(Tables(spark, folder)))


def fold_spread(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fold_spread(metrics.fold_metrics(_preds(Tables(spark, folder))))


def best_model_per_target(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.best_model_per_target(_summary(Tables(spark, folder)))


def model_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.model_ranking(_summary(Tables(spark, folder)))


def metric_matrix(spark: SparkSession, folder: str, metric: str = "f1_macro_mean") -> DataFrame:
    return ranking.metric_matrix(_summary(Tables(spark, folder)), metric)


def metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    bias = metrics.selection_bias(metrics.fold_metrics(_preds(t)), _winners(t))
    return ranking.metric_profile(_summary(t), bias)


def model_pair_delta(
    spark: SparkSession, folder: str, model_a: str = "svm_linear", model_b: str = "svm_rbf"
) -> DataFrame:
    return ranking.model_pair_delta(_summary(Tables(spark, folder)), model_a, model_b)


def best_per_variant(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.best_per_variant(_summary(Tables(spark, folder)))


def target_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.target_difficulty(_summary(Tables(spark, folder)))


def top_confusions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    best = ranking.best_model_per_target(_summary(t))
    return ranking.top_confusions(metrics.confusion_matrix(_preds(t)), best, k)


def results_table(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ranking.results_table(_summary(t), t.model_grid, selection.best_params_mode(_winners(t)))


def _fold_values(t: Tables) -> DataFrame:
    fm = metrics.fold_metrics(_preds(t))
    return fm.select(
        *GROUP,
        "fold",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                    for m in ["f1_macro", "balanced_accuracy", "recall_macro"]
                ]
            )
        ).alias("m"),
    ).select(*GROUP, "fold", "m.metric", "m.value")


def bootstrap_ci(spark: SparkSession, folder: str, n_boot: int = 1000, seed: int = 42) -> DataFrame:
    t = Tables(spark, folder)
    out = inference.bootstrap_ci(_fold_values(t), [*GROUP, "metric"], n_boot=n_boot, seed=seed)
    return out.select(*GROUP, "metric", "n_folds", "mean", "std", "ci_lower", "ci_upper")


def significance_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the pair tests as one CSV and a p-value matrix per target and test; return the pairs."""
    base = out_dir or job_dir(spark, "significance_report", folder)
    pairs = significant_pairs(spark, folder)
    reports.write_csv_file(pairs, f"{base}/pairs")
    schema = pairs.schema
    pairs = reports.read_csv(spark, f"{base}/pairs", schema)
    reports.write_partitioned_csv(inference.pvalue_matrix(pairs), f"{base}/matrices", ["variant", "target", "test"])
    return pairs


def significant_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Paired tests of every two models of a target."""
    preds = _preds(Tables(spark, folder))
    return inference.significance_report(preds, metrics.fold_metrics(preds))


def pvalue_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return inference.pvalue_matrix(significant_pairs(spark, folder))


def significant_pair_share(spark: SparkSession, folder: str) -> DataFrame:
    return inference.significant_pair_share(significant_pairs(spark, folder))


def zero_recall_classes(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.zero_recall_classes(metrics.class_report(_preds(Tables(spark, folder))))


def low_support_classes(spark: SparkSession, folder: str, min_support: int = 10) -> DataFrame:
    preds = _preds(Tables(spark, folder))
    return diagnostics.low_support_classes(preds, metrics.class_report(preds), min_support)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return diagnostics.linear_importance(t.fold_models, t.item_groups)


def group_importance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    imp = diagnostics.linear_importance(t.fold_models, t.item_groups)
    return diagnostics.group_importance(imp, t.item_groups)
