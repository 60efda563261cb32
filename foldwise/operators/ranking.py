"""Rankings and report tables built from the per-model summary.

The summary is the output of ``metrics.icn_normalized`` over ``cv_summary``:
one row per (variant, target, model_key) with mean metrics, ``icn_raw`` and
``icn``. Ties always go to the earlier model in the fixed model order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.sources.tables import MODEL_ORDER, TARGETS


def model_ord(col: str = "model_key") -> Column:
    """Position of a model key in the fixed model order (unknown keys last)."""
    ords = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col(col))
    return F.when(ords > 0, ords).otherwise(F.lit(len(MODEL_ORDER) + 1)).cast("int")


def target_ord(col: str = "target") -> Column:
    ords = F.array_position(F.array(*[F.lit(t) for t in TARGETS]), F.col(col))
    return F.when(ords > 0, ords).otherwise(F.lit(len(TARGETS) + 1)).cast("int")


def best_model_per_target(summary: DataFrame, scope: list[str] = ["variant", "target"]) -> DataFrame:
    best = summary.groupBy(*scope).agg(
        F.max_by(
            F.struct("model_key", "icn", "icn_raw", "f1_macro_mean"),
            F.struct(F.col("icn"), -model_ord()),
        ).alias("b")
    )
    return best.select(*scope, "b.model_key", "b.icn", "b.icn_raw", "b.f1_macro_mean")


def model_ranking(summary: DataFrame, scope: list[str] = ["variant", "target"]) -> DataFrame:
    order = Window.partitionBy(*scope).orderBy(F.col("icn").desc_nulls_last(), model_ord())
    return summary.select(
        *scope,
        "model_key",
        "icn",
        F.row_number().over(order).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy(*scope)).cast("int").alias("n_models"),
    )


def metric_matrix(summary: DataFrame, metric: str = "f1_macro_mean", variant: str = "base") -> DataFrame:
    """Model x target table of one summary column for one variant."""
    if metric not in summary.columns:
        raise ValueError(f"unknown metric {metric!r}")
    base = summary.where(F.col("variant") == variant)
    return (
        base.groupBy("model_key")
        .pivot("target", TARGETS)
        .agg(F.first(F.col(metric).cast("double")))
        .select("model_key", *[F.col(t).cast("double").alias(t) for t in TARGETS])
    )


PROFILE_METRICS = [
    "accuracy_mean",
    "balanced_accuracy_mean",
    "precision_macro_mean",
    "recall_macro_mean",
    "f1_macro_mean",
    "icn_raw",
    "selection_bias",
]


def metric_profile(summary: DataFrame, bias: DataFrame) -> DataFrame:
    """Long table of raw metrics, raw index and selection bias, with the model mean over targets."""
    keys = ["variant", "target", "model_key"]
    per_group_bias = bias.select(*keys, "selection_bias").dropDuplicates(keys)
    wide = summary.join(per_group_bias, keys, "left")
    long = wide.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in PROFILE_METRICS
                ]
            )
        ).alias("m"),
    ).select(*keys, "m.metric", "m.value")
    return long.withColumn(
        "model_mean", F.avg("value").over(Window.partitionBy("variant", "model_key", "metric"))
    )


def model_pair_delta(summary: DataFrame, model_a: str = "svm_linear", model_b: str = "svm_rbf") -> DataFrame:
    a = summary.where(F.col("model_key") == model_a).select(
        "variant", "target", F.col("f1_macro_mean").alias("f1_a")
    )
    b = summary.where(F.col("model_key") == model_b).select(
        "variant", "target", F.col("f1_macro_mean").alias("f1_b")
    )
    return a.join(b, ["variant", "target"]).select(
        "variant", "target", "f1_a", "f1_b", (F.col("f1_b") - F.col("f1_a")).alias("delta")
    )


def best_per_variant(summary: DataFrame, base_variant: str = "base") -> DataFrame:
    best = summary.groupBy("target", "variant").agg(
        F.max_by(
            F.struct(F.col("model_key").alias("best_model"), F.col("f1_macro_mean").alias("best_f1"), "icn"),
            F.struct(F.col("f1_macro_mean"), -model_ord()),
        ).alias("b")
    ).select("target", "variant", "b.*")
    base = best.where(F.col("variant") == base_variant).select(
        "target", F.col("best_f1").alias("_base_f1")
    )
    return best.join(base, "target", "left").select(
        "target", "variant", "best_model", "best_f1", "icn",
        (F.col("best_f1") - F.col("_base_f1")).alias("gain"),
    )


def target_difficulty(summary: DataFrame) -> DataFrame:
    best = summary.groupBy("variant", "target").agg(
        F.max_by(
            F.struct(F.col("model_key").alias("best_model"), F.col("icn_raw").alias("best_icn_raw")),
            F.struct(F.col("icn_raw"), -model_ord()),
        ).alias("b")
    ).select("variant", "target", "b.*")
    order = Window.partitionBy("variant").orderBy(F.col("best_icn_raw").desc_nulls_last())
    return best.withColumn("difficulty_rank", F.rank().over(order).cast("int"))


def top_confusions(confusion: DataFrame, best: DataFrame, k: int = 3) -> DataFrame:
    cells = confusion.join(
        best.select("variant", "target", "model_key"), ["variant", "target", "model_key"], "left_semi"
    ).where((F.col("true_label") != F.col("pred_label")) & (F.col("n") > 0))
    order = Window.partitionBy("variant", "target").orderBy(
        F.col("n").desc(), F.col("true_label"), F.col("pred_label")
    )
    ranked = cells.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= k).select(
        "variant", "target", "position", "model_key", "true_label", "pred_label", "n", "row_share"
    )


def fixed3(x: Column) -> Column:
    """3-place text, exact halves to even (0.0625 gives '0.062')."""
    return F.format_string("%.3f", F.bround(x, 3))


def results_table(summary: DataFrame, model_grid: DataFrame, bpm: DataFrame, variant: str = "base") -> DataFrame:
    """Display rows per (target, model_name) in target then model order."""
    names = model_grid.select("model_key", "model_ord", "display_name", "implemented").dropDuplicates(
        ["model_key"]
    )
    rows = (
        summary.where(F.col("variant") == variant)
        .join(bpm.where(F.col("variant") == variant).drop("variant"), ["target", "model_key"], "left")
        .join(names, "model_key", "left")
    )
    implemented = F.coalesce(F.col("implemented"), F.lit(True))

    def mean_std(m: str) -> Column:
        text = F.concat(fixed3(F.col(f"{m}_mean")), F.lit(" +/- "), fixed3(F.col(f"{m}_std")))
        return F.when(implemented, text).otherwise(F.lit("not implemented"))

    return rows.select(
        "target",
        F.coalesce(F.col("display_name"), F.col("model_key")).alias("model_name"),
        mean_std("f1_macro").alias("f1"),
        mean_std("balanced_accuracy").alias("balanced_accuracy"),
        mean_std("recall_macro").alias("recall"),
        mean_std("precision_macro").alias("precision"),
        F.when(implemented, fixed3(F.col("icn"))).otherwise(F.lit("not implemented")).alias("icn"),
        F.when(implemented, F.col("best_params_mode")).otherwise(F.lit("")).alias("best_params"),
        target_ord().alias("_t"),
        F.coalesce(F.col("model_ord"), model_ord()).alias("_m"),
    ).orderBy("_t", "_m").drop("_t", "_m")
