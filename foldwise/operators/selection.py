"""Hyperparameter candidates and the choice of a winner per outer fold.

Candidates enumerate every combination of a model's settings, setting names
in ascending order and the last name changing fastest, values in list order.
The first best candidate wins (highest inner score, ties to the lowest
``cand_ord``). Parameter text joins ``name=value`` in name order with ', ',
writes a null value as ``None`` and is ``default`` when there are no settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["variant", "target", "model_key"]


def params_text(params: Column) -> Column:
    """Text of an array<struct<name, value>> of settings."""
    ordered = F.array_sort(params)
    parts = F.transform(
        ordered, lambda p: F.concat(p["name"], F.lit("="), F.coalesce(p["value"], F.lit("None")))
    )
    return F.when(F.size(params) == 0, F.lit("default")).otherwise(F.array_join(parts, ", "))


def candidate_grid(model_grid: DataFrame) -> DataFrame:
    """Expand the model registry into its ordered candidates.

    Returns model_key, model_ord, cand_ord, params (array of name/value
    structs), params_text and n_params. A model without settings has one
    candidate with no parameters.
    """
    settings = model_grid.groupBy("model_key", "model_ord").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("param_name").isNotNull(),
                    F.struct(F.col("param_name").alias("name"), F.col("param_values").alias("values")),
                )
            )
        ).alias("settings")
    )
    sizes = F.transform(F.col("settings"), lambda s: F.size(s["values"]))
    total = F.aggregate(sizes, F.lit(1), lambda acc, x: acc * x)
    # stride of setting j is the product of the sizes after it (last changes fastest)
    strides = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("settings") - 1, F.lit(0))),
        lambda j: F.aggregate(
            F.slice(sizes, j + 2, F.greatest(F.size("settings") - j - 1, F.lit(0))),
            F.lit(1),
            lambda acc, x: acc * x,
        ),
    )
    expanded = settings.select(
        "model_key",
        "model_ord",
        "settings",
        strides.alias("strides"),
        F.explode(F.sequence(F.lit(0), total - 1)).alias("i"),
    )
    params = F.transform(
        F.col("settings"),
        lambda s, j: F.struct(
            s["name"].alias("name"),
            F.element_at(
                s["values"],
                (F.floor(F.col("i") / F.element_at("strides", j + 1)) % F.size(s["values"])).cast("int")
                + 1,
            ).alias("value"),
        ),
    )
    return expanded.select(
        "model_key",
        "model_ord",
        (F.col("i") + 1).cast("int").alias("cand_ord"),
        params.alias("params"),
    ).select(
        "model_key",
        "model_ord",
        "cand_ord",
        "params",
        params_text(F.col("params")).alias("params_text"),
        F.size("params").cast("int").alias("n_params"),
    )


def tuning_selection(tuning_log: DataFrame, group: list[str] = GROUP, fold: str = "fold") -> DataFrame:
    """Winning candidate per (group, fold) of a logged inner cross-validation run."""
    keys = [*group, fold]
    log = tuning_log.dropDuplicates([*keys, "cand_ord"])
    order = F.struct(F.col("inner_score"), -F.col("cand_ord"))
    return log.groupBy(*keys).agg(
        F.max_by(F.struct("cand_ord", "params", "inner_score"), order).alias("w"),
        F.countDistinct("cand_ord").cast("int").alias("n_candidates"),
    ).select(
        *keys,
        F.col("w.cand_ord").alias("cand_ord"),
        params_text(F.col("w.params")).alias("params_text"),
        F.col("w.inner_score").alias("inner_score"),
        "n_candidates",
    )


def param_wins(winners: DataFrame, group: list[str] = GROUP, fold: str = "fold") -> DataFrame:
    """Folds won per (group, params_text), with the group's folds and the earliest won fold."""
    folds = Window.partitionBy(*group)
    return (
        winners.groupBy(*group, "params_text")
        .agg(F.count(F.lit(1)).alias("wins"), F.min(fold).alias("first_fold"))
        .withColumn("folds", F.sum("wins").over(folds))
    )


def param_stability(winners: DataFrame, group: list[str] = GROUP, fold: str = "fold") -> DataFrame:
    wins = param_wins(winners, group, fold)
    return wins.select(
        *group, "params_text", "wins", "folds", (F.col("wins") / F.col("folds")).alias("share")
    )


def best_params_mode(winners: DataFrame, group: list[str] = GROUP, fold: str = "fold") -> DataFrame:
    """The most often chosen parameters as 'text (wins/folds)'; the earliest fold breaks ties."""
    wins = param_wins(winners, group, fold)
    best = wins.groupBy(*group).agg(
        F.max_by(
            F.struct("params_text", "wins", "folds"),
            F.struct(F.col("wins"), -F.col("first_fold")),
        ).alias("b")
    )
    return best.select(
        *group,
        F.concat(
            F.col("b.params_text"),
            F.lit(" ("),
            F.col("b.wins").cast("string"),
            F.lit("/"),
            F.col("b.folds").cast("string"),
            F.lit(")"),
        ).alias("best_params_mode"),
    )
