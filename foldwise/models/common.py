"""Shared preparation of training splits for the classifiers.

A *split* is one training set and the rows it predicts, named by key columns
(for example target and outer fold, or target, outer fold and inner fold).
Trainers receive ``train`` (keys, id, label, features) and ``test`` (keys, id,
features) and return one prediction per test row.

Scaling and class weights are computed per split from its training rows only:
centre by the mean, divide by the population std (1 when it is 0), and weight
a row of class c by n / (K * n_c).

Training rows on pass/fail items may come counted: one row per distinct answers and
label, with their number in ``n_rows``. What trainers read then doesn't grow with the data.
For nearest neighbours such a row also lists the lowest ids that it stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SID = "_sid"
ROWS = "n_rows"
IDS = "lowest_ids"
# Most pass/fail features whose patterns one task holds all at once (2**18).
CUBE_FEATURES = 18


def row_count(train: DataFrame) -> Column:
    """The number of training rows in a group, whether they are counted or not."""
    return F.sum(ROWS) if ROWS in train.columns else F.count(F.lit(1))


def counted_rows(train: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """The training rows of every split counted by label and features."""
    return train.groupBy(*keys, "label", *features).agg(row_count(train).alias(ROWS))


def split_id(keys: list[str]) -> Column:
    """One string key per split, built from its key columns."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def with_sid(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumn(SID, split_id(keys))


def scaling_stats(train: DataFrame, features: list[str]) -> DataFrame:
    """Per split: arrays ``_center`` and ``_scale`` of the training rows."""
    aggs = []
    for c in features:
        if ROWS in train.columns:
            mean, square = (F.sum(F.col(ROWS) * F.col(c) ** p) / F.sum(ROWS) for p in (1, 2))
            aggs += [mean.alias(f"_m_{c}"), F.sqrt(square - mean * mean).alias(f"_s_{c}")]
            continue
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    stats = train.groupBy(SID).agg(*aggs)
    return stats.select(
        SID,
        F.array(*[F.col(f"_m_{c}") for c in features]).alias("_center"),
        F.array(
            *[F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}")) for c in features]
        ).alias("_scale"),
    )


def feature_vector(df: DataFrame, features: list[str], stats: DataFrame | None) -> DataFrame:
    """Add ``x`` (array<double>): the features, scaled with the split's stats when given."""
    raw = F.array(*[F.col(c).cast("double") for c in features])
    if stats is None:
        return df.withColumn("x", raw)
    joined = df.join(F.broadcast(stats), SID)
    return joined.withColumn(
        "x",
        F.zip_with(
            F.zip_with(raw, F.col("_center"), lambda v, m: v - m), F.col("_scale"), lambda v, s: v / s
        ),
    ).drop("_center", "_scale")


def class_weights(train: DataFrame) -> DataFrame:
    """Per (split, label): the balanced weight n / (K * n_class) and n_class.

    Where the rows have a column ``class_weighted``, splits in which it is false weigh all rows 1.
    """
    if "class_weighted" in train.columns:
        weighted = train.groupBy(SID).agg(F.bool_and("class_weighted").alias("_on"))
        plain = class_weights(train.drop("class_weighted")).join(F.broadcast(weighted), SID)
        own = {c: F.when(F.col("_on"), F.col(c)).otherwise(1.0) for c in ("cw", "cw_num", "cw_den")}
        return plain.withColumns(own).drop("_on")
    counts = train.groupBy(SID, "label").agg(row_count(train).alias("n_class"))
    totals = counts.groupBy(SID).agg(F.sum("n_class").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.join(totals, SID).select(
        SID,
        "label",
        "n_class",
        (F.col("_n") / (F.col("_k") * F.col("n_class"))).alias("cw"),
        F.col("_n").cast("double").alias("cw_num"),
        (F.col("_k") * F.col("n_class")).cast("double").alias("cw_den"),
    )


def compressed(train_x: DataFrame, weights: DataFrame | None) -> DataFrame:
    """Distinct (split, label, x) with ``cnt`` rows and total weight ``w``.

    ``cw_num / cw_den`` is the class weight as an exact ratio of counts, so a
    class mass can be formed as ``count * cw_num / cw_den`` in one rounding.

    Repeated feature patterns are common on pass/fail items, so every
    iterative trainer reads this much smaller table.
    """
    grouped = train_x.groupBy(SID, "label", "x").agg(row_count(train_x).alias("cnt"))
    if weights is None:
        return grouped.select(
            "*", F.col("cnt").cast("double").alias("w"), F.lit(1.0).alias("cw_num"), F.lit(1.0).alias("cw_den")
        )
    w = weights.select(SID, "label", "cw", "cw_num", "cw_den")
    return grouped.join(F.broadcast(w), [SID, "label"]).select(
        SID, "label", "x", "cnt", (F.col("cnt") * F.col("cw")).alias("w"), "cw_num", "cw_den"
    )


def split_labels(train: DataFrame) -> dict[str, list[int]]:
    """Sorted training labels of every split (a small per-split summary)."""
    rows = train.groupBy(SID).agg(F.array_sort(F.collect_set("label")).alias("labels")).collect()
    return {r[SID]: list(r["labels"]) for r in rows}


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with its groups dealt over the whole cluster.

    Small tables with much work per group would otherwise end up in one task,
    since adaptive execution merges partitions by their size.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def two_valued(data: DataFrame, width: int) -> bool:
    """Whether every feature takes at most two values in each split, few enough for a cube of patterns."""
    if width > CUBE_FEATURES:
        return False
    ends = data.groupBy(SID).agg(*[F.array(F.min(F.col("x")[i]), F.max(F.col("x")[i])).alias(f"_{i}") for i in range(width)])
    ends = ends.select(SID, F.array(*[f"_{i}" for i in range(width)]).alias("_ends"))
    between = F.exists(F.arrays_zip("x", "_ends"), lambda v: ~F.array_contains(v["_ends"], v["x"]))
    return data.join(F.broadcast(ends), SID).where(between).isEmpty()
