"""Jobs over the screening log: validated load, curation, profiling, feature
preparation and fold assignment.

C, the curated table, is the valid latest version of each screening (see
``operators.curate``). Jobs take a Spark session and the folder holding the
tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import curate, features, folds, profile
from foldwise.session import job_dir
from foldwise.sinks.tables import written
from foldwise.sources.tables import ITEMS, TARGETS, Tables, table_path

CURATED = "curated"
QUARANTINE = "quarantine"


def curated_table(t: Tables, columns: list[str] | None = curate.MODEL_COLUMNS) -> DataFrame:
    """C with the columns the modelling jobs read (all columns with ``columns=None``)."""
    return curate.curated(t.screenings, t.stage_groupings, columns)


def labelled(t: Tables, targets: list[str] | None = None) -> DataFrame:
    """C stacked to one row per (screening_id, target) with label and items."""
    return features.prepare_xy(curated_table(t), targets)


def outer_split_rows(t: Tables, targets: list[str] | None = None, variant: str = "base") -> DataFrame:
    """Labelled C rows with the outer fold in which the logged run scored them."""
    scored = (
        t.fold_predictions.where(F.col("variant") == variant)
        .select("target", "screening_id", "fold")
        .distinct()
    )
    # Only the scored screenings go through curation, with all their versions.
    own = t.screenings.join(scored.select("screening_id").distinct(), "screening_id", "left_semi")
    curated = curate.curated(own, t.stage_groupings, curate.MODEL_COLUMNS)
    return features.prepare_xy(curated, targets).join(scored, ["target", "screening_id"])


def ingest_screenings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keep each screening's latest version, validate it, write curated and quarantine tables.

    Both tables are overwritten on every run, so a rerun on the same input
    rewrites identical tables. Returns one row per screening_id: the version
    kept, whether it is valid, and the first failed check.
    """
    t = Tables(spark, folder)
    out_dir = out_dir or job_dir(spark, "ingest_screenings", os.path.abspath(folder))
    checked = curate.validate(curate.latest_versions(t.screenings), t.stage_groupings)
    cols = t.screenings.columns
    good = written(spark, checked.where("valid").select(*cols), f"{out_dir}/{CURATED}")
    bad = written(spark, checked.where(~F.col("valid")).select(*cols, "reason"), f"{out_dir}/{QUARANTINE}")
    return good.select(
        "screening_id", "version", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    ).unionByName(bad.select("screening_id", "version", F.lit(False).alias("valid"), "reason"))


def required_columns(item_groups: DataFrame) -> list[str]:
    items = [r["item"] for r in item_groups.orderBy("item_ord").select("item").collect()]
    return ["screening_id", *items, *TARGETS]


def schema_check(
    spark: SparkSession, folder: str, path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Report every required column of a screening table and fail if any is absent."""
    from foldwise.sources.screenings import check_columns

    t = Tables(spark, folder)
    path = path or table_path(folder, "screenings")
    return check_columns(spark, path, fmt, required_columns(t.item_groups))


def dataset_quality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_quality(Tables(spark, folder).screenings)


def prepare_xy(spark: SparkSession, folder: str, targets: list[str] | None = None) -> DataFrame:
    return labelled(Tables(spark, folder), targets)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_distribution(labelled(Tables(spark, folder)))


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.target_summary(class_distribution(spark, folder))


def fold_plan(spark: SparkSession, folder: str, max_outer: int = 5, max_inner: int = 3) -> DataFrame:
    return folds.fold_plan(class_distribution(spark, folder), max_outer, max_inner)


def stratified_folds(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded stratified outer folds per target, k = k_outer of the fold plan."""
    t = Tables(spark, folder)
    rows = labelled(t).select("screening_id", "target", "label")
    plan = folds.fold_plan(profile.class_distribution(rows))
    staged = rows.join(F.broadcast(plan.select("target", "k_outer")), "target")
    return folds.assign_folds(staged, ["target"], k="k_outer", seed=seed, strata="label").select(
        "screening_id", "target", "fold"
    )


def plain_folds(spark: SparkSession, folder: str, k: int = 2, seed: int = 42) -> DataFrame:
    rows = curated_table(Tables(spark, folder)).select("screening_id")
    return folds.assign_folds(rows, [], k=k, seed=seed).select("screening_id", "fold")


def inner_folds(spark: SparkSession, folder: str, max_inner: int = 3, seed: int = 123) -> DataFrame:
    t = Tables(spark, folder)
    split = outer_split_rows(t).select("target", "screening_id", "label", "fold")
    inner = folds.inner_folds(split, ["target"], max_inner, seed)
    return inner.select(
        "target",
        F.col("train_fold").alias("fold"),
        "screening_id",
        "inner_fold",
        "n_inner",
        "stratified",
        "warning",
    )


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    specs = features.interaction_spec_list(t.item_groups)
    return curated_table(t).select("screening_id", *features.interaction_columns(specs))


def group_rare_classes(spark: SparkSession, folder: str, target: str = "stage", threshold: int = 50) -> DataFrame:
    c = curated_table(Tables(spark, folder)).select("screening_id", F.col(target).cast("int").alias("label"))
    return features.group_rare_classes(c, threshold).select("screening_id", "label", "grouped_label")


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    split = outer_split_rows(Tables(spark, folder))
    return features.standard_scale(split)


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    split = outer_split_rows(Tables(spark, folder))
    return features.balanced_weights(split)


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_correlation(curated_table(Tables(spark, folder)), ITEMS)


def target_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return profile.target_crosstab(curated_table(Tables(spark, folder)))
