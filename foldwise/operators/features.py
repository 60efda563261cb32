"""Feature preparation: stacking targets, item interactions, rare-class
grouping, training-split scaling statistics and class weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.joins import broadcast_if_small
from foldwise.sources.tables import ITEMS, TARGETS


def prepare_xy(
    curated: DataFrame,
    targets: list[str] | None = None,
    items: list[str] = ITEMS,
    id_col: str = "screening_id",
) -> DataFrame:
    """One row per (id, target): the target's value as int ``label`` and the items as doubles."""
    targets = list(TARGETS if targets is None else targets)
    unknown = [t for t in targets if t not in TARGETS]
    if unknown:
        raise ValueError(f"unknown target(s): {', '.join(unknown)}")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("int").alias("label")) for t in targets])
    ).alias("_t")
    return curated.select(
        F.col(id_col).cast("bigint").alias(id_col), stacked, *[F.col(c).cast("double").alias(c) for c in items]
    ).select(id_col, "_t.target", "_t.label", *items)


def interaction_specs(item_groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of items in one group, a before b in item order, with the derived name."""
    a = item_groups.select(
        F.col("group_name"), F.col("item").alias("a"), F.col("item_ord").alias("ord_a"), F.col("abbrev").alias("ab_a")
    )
    b = item_groups.select(
        F.col("group_name"), F.col("item").alias("b"), F.col("item_ord").alias("ord_b"), F.col("abbrev").alias("ab_b")
    )
    return (
        a.join(b, "group_name")
        .where(F.col("ord_a") < F.col("ord_b"))
        .select(
            "a", "b", "ord_a", "ord_b", F.concat(F.col("ab_a"), F.lit("_x_"), F.col("ab_b")).alias("name")
        )
    )


def interaction_columns(specs: list[tuple[str, str, str]]) -> list[Column]:
    """Columns ``name = 1.0 if a == 1 and b == 1 else 0.0`` for (a, b, name) specs."""
    names = [n for _, _, n in specs]
    dup = sorted({n for n in names if names.count(n) > 1})
    if dup:
        raise ValueError(f"interaction names produced twice: {', '.join(dup)}")
    return [
        F.when((F.col(a) == 1) & (F.col(b) == 1), F.lit(1.0)).otherwise(F.lit(0.0)).alias(n)
        for a, b, n in specs
    ]


def interaction_spec_list(item_groups: DataFrame) -> list[tuple[str, str, str]]:
    """The pair specs as a list, in item order (a small configuration table)."""
    rows = interaction_specs(item_groups).orderBy("ord_a", "ord_b").collect()
    return [(r["a"], r["b"], r["name"]) for r in rows]


def group_rare_classes(labelled: DataFrame, threshold: int = 50, label: str = "label") -> DataFrame:
    """Add ``grouped_label``: classes with support below ``threshold`` become max(label) + 1."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_support")).withColumn("_one", F.lit(1))
    top = counts.agg(F.max(label).alias("_max")).withColumn("_one", F.lit(1))
    mapping = counts.join(top, "_one").select(
        label,
        F.when(F.col("_support") < threshold, F.col("_max") + 1)
        .otherwise(F.col(label))
        .alias("grouped_label"),
    )
    return labelled.join(broadcast_if_small(mapping, 100_000), label, "left")


def outer_training_rows(split_rows: DataFrame, keys: list[str] = ["target"], fold: str = "fold") -> DataFrame:
    """Each row once per outer fold it trains: column ``train_fold`` (the held-out fold)."""
    folds = split_rows.select(*keys, F.col(fold).alias("train_fold")).distinct()
    return split_rows.join(broadcast_if_small(folds, 1_000_000), keys).where(F.col(fold) != F.col("train_fold"))


def standard_scale(
    split_rows: DataFrame, items: list[str] = ITEMS, keys: list[str] = ["target"], fold: str = "fold"
) -> DataFrame:
    """Per (keys, fold, item): n_train, center (mean) and population scale of the training split.

    A scale of 0 is replaced by 1. ``split_rows`` holds one row per (keys, id)
    with its outer ``fold``; the training split of fold f is every other fold.
    Rows are summed up once per fold; a training split combines the sums of its folds.
    """
    x = [F.struct(
        F.lit(c).alias("item"), F.count(c).alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * F.count(c)).alias("spread"),
        F.min(c).alias("low"), F.max(c).alias("high"),
    ) for c in items]
    sums = split_rows.groupBy(*keys, fold).agg(F.array(*x).alias("v"))
    # One small row per key holds the sums of all folds; each fold leaves out its own.
    folds = sums.groupBy(*keys).agg(F.collect_list(F.struct(F.col(fold).alias("fold"), "v")).alias("all"))
    pairs = folds.select(*keys, "all", F.explode("all.fold").alias("_held")).select(*keys, "_held", F.explode("all").alias("own"))
    parts = pairs.where("own.fold != _held").select(*keys, "_held", F.explode("own.v").alias("v")).where("v.n > 0")
    whole = parts.groupBy(*keys, "_held", "v.item").agg(
        F.sum("v.n").alias("n_train"), (F.sum(F.col("v.n") * F.col("v.mean")) / F.sum("v.n")).alias("center"),
        F.collect_list("v").alias("v"), (F.min("v.low") == F.max("v.high")).alias("constant"))
    spread = F.aggregate("v", F.lit(0.0), lambda s, p: s + p["spread"] + p["n"] * F.pow(p["mean"] - F.col("center"), F.lit(2)))
    scale = F.when(F.col("constant"), 1.0).otherwise(F.sqrt(spread / F.col("n_train")))
    return whole.select(*keys, F.col("_held").alias(fold), "item", "n_train", "center", scale.alias("scale"))


def class_weights(train_counts: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """weight = n / (K * n_class) from per-(keys, label) counts ``n_class``."""
    w = Window.partitionBy(*keys)
    return train_counts.select(
        *keys,
        label,
        "n_class",
        (F.sum("n_class").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_class"))).alias("weight"),
    )


def balanced_weights(split_rows: DataFrame, keys: list[str] = ["target"], fold: str = "fold", label: str = "label") -> DataFrame:
    """Per (keys, fold, label) of the training split: n_class and weight = n / (K n_class).

    Counts are additive, so the training counts of fold f are the key's totals
    minus fold f's counts: no row is copied per fold.
    """
    per_fold = split_rows.groupBy(*keys, fold, label).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_fold.groupBy(*keys, label).agg(F.sum("_n").alias("_total"))
    folds = per_fold.select(*keys, F.col(fold).alias("_f")).distinct()
    grid = totals.join(folds, keys)
    train = (
        grid.join(
            per_fold.withColumnRenamed(fold, "_f"), [*keys, "_f", label], "left"
        )
        .select(*keys, F.col("_f").alias(fold), label, (F.col("_total") - F.coalesce("_n", F.lit(0))).alias("n_class"))
        .where(F.col("n_class") > 0)
    )
    return class_weights(train, [*keys, fold], label)
