"""Classification metrics over a predictions table.

A predictions table has grouping columns (for example variant, target and
model_key), a ``fold`` column and integer ``label`` and ``pred`` columns. All
metrics come from counts of (group, fold, label, pred) cells, so the heavy
work is one partial aggregation; everything after it runs on small tables.

Rules:

- per class: precision = tp / predicted, recall = tp / support,
  F1 = 2 tp / (support + predicted), each 0 when its denominator is 0;
- macro averages run over the labels seen in the fold's truth or predictions;
  balanced accuracy averages recall over the truth labels only;
- pooled metrics (confusion matrix, class report) add the folds up first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["variant", "target", "model_key"]
METRICS = ["accuracy", "balanced_accuracy", "precision_macro", "recall_macro", "f1_macro"]


def logged_predictions(fold_predictions: DataFrame) -> DataFrame:
    """Logged predictions with exact repeats counted once and failed scores dropped.

    Rows equal in (variant, target, model_key, screening_id) are copies, so the
    repeats are removed on that key.
    """
    return fold_predictions.where(F.col("pred").isNotNull()).dropDuplicates(
        ["variant", "target", "model_key", "screening_id"]
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def cell_counts(preds: DataFrame, keys: list[str], count: str | None = None) -> DataFrame:
    """Rows per (keys, label, pred); each row stands for ``count`` of them if that column is named."""
    return preds.groupBy(*keys, "label", "pred").agg((F.sum(count) if count else F.count(F.lit(1))).alias("n"))


def class_counts(cells: DataFrame, keys: list[str]) -> DataFrame:
    """tp, support and predicted per (keys, cls) for every label seen in label or pred."""
    sides = F.explode(
        F.array(
            F.struct(
                F.col("label").alias("cls"),
                F.col("n").alias("support"),
                F.when(F.col("label") == F.col("pred"), F.col("n")).otherwise(0).alias("tp"),
                F.lit(0).cast("bigint").alias("predicted"),
            ),
            F.struct(
                F.col("pred").alias("cls"),
                F.lit(0).cast("bigint").alias("support"),
                F.lit(0).cast("bigint").alias("tp"),
                F.col("n").alias("predicted"),
            ),
        )
    ).alias("s")
    return (
        cells.select(*keys, sides)
        .select(*keys, "s.*")
        .groupBy(*keys, "cls")
        .agg(
            F.sum("tp").alias("tp"),
            F.sum("support").alias("support"),
            F.sum("predicted").alias("predicted"),
        )
    )


def with_class_scores(counts: DataFrame) -> DataFrame:
    return counts.select(
        "*",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
    )


def fold_metrics(preds: DataFrame, group: list[str] = GROUP, fold: str = "fold", count: str | None = None) -> DataFrame:
    """Accuracy, balanced accuracy and macro precision, recall and F1 per (group, fold)."""
    keys = [*group, fold]
    scored = with_class_scores(class_counts(cell_counts(preds, keys, count), keys))
    return scored.groupBy(*keys).agg(
        F.sum("support").alias("n_rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"),
    )


def truth_labels(preds: DataFrame, scope: list[str]) -> DataFrame:
    """Labels present in ``label`` per ``scope`` (for example variant and target)."""
    return preds.select(*scope, "label").distinct()


def confusion_matrix(
    preds: DataFrame, group: list[str] = GROUP, scope: list[str] | None = None
) -> DataFrame:
    """Dense pooled true x predicted counts over the truth labels of each scope.

    ``scope`` is the part of ``group`` whose models share one label set
    (default: all of ``group`` but the last column). Predictions outside the
    label set are not counted; row_share divides by the row sum of the cells.
    """
    scope = scope if scope is not None else group[:-1]
    labels = truth_labels(preds, scope)
    groups = preds.select(*group).distinct()
    grid = (
        groups.join(labels.withColumnRenamed("label", "true_label"), scope)
        .join(labels.withColumnRenamed("label", "pred_label"), scope)
    )
    cells = cell_counts(preds, group).select(
        *group, F.col("label").alias("true_label"), F.col("pred").alias("pred_label"), "n"
    )
    dense = grid.join(cells, [*group, "true_label", "pred_label"], "left").fillna(0, ["n"])
    row = Window.partitionBy(*group, "true_label")
    return dense.select(
        *group,
        "true_label",
        "pred_label",
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / (F.sum("n").over(row) + F.lit(1e-12))).alias("row_share"),
    )


def class_report(
    preds: DataFrame, group: list[str] = GROUP, scope: list[str] | None = None
) -> DataFrame:
    """Pooled per-class precision, recall, F1 and support, with accuracy and averages."""
    scope = scope if scope is not None else group[:-1]
    labels = truth_labels(preds, scope).withColumnRenamed("label", "cls")
    counts = class_counts(cell_counts(preds, group), group)
    # A class for which a model has no row left still gets its row of zeros.
    grid = preds.select(*group).distinct().join(labels, scope)
    per_class = with_class_scores(grid.join(counts, [*group, "cls"], "left").fillna(0, ["tp", "predicted", "support"]))
    classes = per_class.select(
        *group,
        F.col("cls").cast("string").alias("row_name"),
        "precision",
        "recall",
        "f1",
        F.col("support").cast("bigint").alias("support"),
    )
    totals = counts.groupBy(*group).agg(
        F.sum("support").alias("_all"), F.sum("tp").alias("_tp")
    )
    accuracy = totals.select(
        *group,
        F.lit("accuracy").alias("row_name"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        (F.col("_tp") / F.col("_all")).alias("f1"),
        F.col("_all").cast("bigint").alias("support"),
    )
    avgs = per_class.groupBy(*group).agg(
        F.avg("precision").alias("m_p"),
        F.avg("recall").alias("m_r"),
        F.avg("f1").alias("m_f"),
        F.sum("support").alias("s"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f"),
    )
    macro = avgs.select(
        *group,
        F.lit("macro avg").alias("row_name"),
        F.col("m_p").alias("precision"),
        F.col("m_r").alias("recall"),
        F.col("m_f").alias("f1"),
        F.col("s").cast("bigint").alias("support"),
    )
    weighted = avgs.select(
        *group,
        F.lit("weighted avg").alias("row_name"),
        _ratio(F.col("w_p"), F.col("s")).alias("precision"),
        _ratio(F.col("w_r"), F.col("s")).alias("recall"),
        _ratio(F.col("w_f"), F.col("s")).alias("f1"),
        F.col("s").cast("bigint").alias("support"),
    )
    return classes.unionByName(accuracy).unionByName(macro).unionByName(weighted)


def _sample_std(c: str) -> Column:
    return F.when(F.count(c) > 1, F.stddev_samp(c)).when(F.count(c) == 1, F.lit(0.0))


def cv_summary(
    preds: DataFrame,
    winners: DataFrame | None = None,
    group: list[str] = GROUP,
    fold: str = "fold",
    id_col: str = "screening_id",
) -> DataFrame:
    """Mean and sample std over folds of each metric and of the winning inner score.

    ``winners`` holds one row per (group, fold) with ``inner_score`` (see
    ``selection.tuning_selection``); groups without such rows get null inner
    statistics.
    """
    fm = fold_metrics(preds, group, fold)
    aggs = [F.count(F.lit(1)).cast("int").alias("k_outer")]
    for m in METRICS:
        aggs += [F.avg(m).alias(f"{m}_mean"), _sample_std(m).alias(f"{m}_std")]
    summary = fm.groupBy(*group).agg(*aggs)
    n_min = (
        preds.groupBy(*group, "label")
        .agg(F.countDistinct(id_col).alias("_n"))
        .groupBy(*group)
        .agg(F.min("_n").alias("n_min"))
    )
    out = summary.join(n_min, group, "left")
    if winners is not None:
        inner = winners.groupBy(*group).agg(
            F.avg("inner_score").alias("inner_score_mean"),
            _sample_std("inner_score").alias("inner_score_std"),
        )
        out = out.join(inner, group, "left")
    else:
        out = out.withColumn("inner_score_mean", F.lit(None).cast("double")).withColumn(
            "inner_score_std", F.lit(None).cast("double")
        )
    cols = [*group, "k_outer", "n_min"]
    for m in METRICS:
        cols += [f"{m}_mean", f"{m}_std"]
    return out.select(
        *cols,
        "inner_score_mean",
        "inner_score_std",
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - F.col("f1_macro_std"))).alias(
            "stability_raw"
        ),
    )


def selection_bias(
    fold_scores: DataFrame, winners: DataFrame, group: list[str] = GROUP, fold: str = "fold"
) -> DataFrame:
    """Winning inner score minus outer-fold macro F1, per fold and averaged per group."""
    joined = winners.select(*group, fold, "inner_score").join(
        fold_scores.select(*group, fold, F.col("f1_macro").alias("outer_f1")), [*group, fold]
    )
    bias = F.col("inner_score") - F.col("outer_f1")
    return joined.select(
        *group,
        fold,
        "inner_score",
        "outer_f1",
        bias.alias("bias"),
        F.avg(bias).over(Window.partitionBy(*group)).alias("selection_bias"),
    )


# Weights of the composite index: F1, balanced accuracy, recall, precision, stability.
ICN_WEIGHTS = {"f1": 0.40, "balanced": 0.25, "recall": 0.20, "precision": 0.10, "stability": 0.05}


def _icn(f1: Column, balanced: Column, recall: Column, precision: Column, stability: Column) -> Column:
    w = ICN_WEIGHTS
    return (
        F.lit(w["f1"]) * f1
        + F.lit(w["balanced"]) * balanced
        + F.lit(w["recall"]) * recall
        + F.lit(w["precision"]) * precision
        + F.lit(w["stability"]) * stability
    )


def icn_raw(summary: DataFrame) -> Column:
    """Raw composite index of a cv_summary row."""
    return _icn(
        F.col("f1_macro_mean"),
        F.col("balanced_accuracy_mean"),
        F.col("recall_macro_mean"),
        F.col("precision_macro_mean"),
        F.col("stability_raw"),
    )


def icn_normalized(summary: DataFrame, scope: list[str] = GROUP[:-1]) -> DataFrame:
    """Add ``icn_raw``, ``stability`` and ``icn`` (components min-max scaled within scope)."""
    w = Window.partitionBy(*scope)

    def scaled(c: str) -> Column:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        return (F.col(c) - lo) / (hi - lo + F.lit(1e-12))

    lone = F.count(F.lit(1)).over(w) == 1
    stability = F.when(lone, F.col("stability_raw")).otherwise(1 - scaled("f1_macro_std"))
    normalized = _icn(
        scaled("f1_macro_mean"),
        scaled("balanced_accuracy_mean"),
        scaled("recall_macro_mean"),
        scaled("precision_macro_mean"),
        stability,
    )
    raw = icn_raw(summary)
    return summary.select(
        "*",
        raw.alias("icn_raw"),
        stability.alias("stability"),
        F.when(lone, raw).otherwise(normalized).alias("icn"),
    )


def fold_spread(fold_scores: DataFrame, group: list[str] = GROUP, value: str = "f1_macro") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of the fold values of each group."""
    stats = fold_scores.groupBy(*group).agg(
        F.count(value).cast("int").alias("n_folds"),
        F.percentile(value, 0.25).alias("q1"),
        F.percentile(value, 0.5).alias("median"),
        F.percentile(value, 0.75).alias("q3"),
        F.min(value).alias("f1_min"),
        F.max(value).alias("f1_max"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    whiskers = (
        fold_scores.select(*group, value)
        .join(stats, group)
        .groupBy(*group)
        .agg(
            F.min(F.when(v >= lo, v)).alias("whisker_low"),
            F.max(F.when(v <= hi, v)).alias("whisker_high"),
            F.count(F.when((v < lo) | (v > hi), v)).cast("int").alias("n_outliers"),
        )
    )
    return stats.join(whiskers, group).select(
        *group, "n_folds", "q1", "median", "q3", "iqr",
        "whisker_low", "whisker_high", "n_outliers", "f1_min", "f1_max",
    )
