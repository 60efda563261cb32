"""The model comparison on tables of labelled vectors, whose features are continuous."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.threshold_tree import threshold_tree
from foldwise.plans.experiment import TRAINERS, cross_validate, study_rows
from foldwise.session import job_dir
from foldwise.sinks.results import input_code
from foldwise.sources.tables import read_table, table_path


def _tree(spark, train, test, keys, feats, cands):
    return threshold_tree(spark, train, test, keys, feats, cands)


# Trees on pass/fail items know two values per feature; these split at thresholds.
CONTINUOUS_TRAINERS = TRAINERS | {"tree": _tree}


def labelled_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row per usable vector: screening_id, target ('label'), label and one column a feature.

    Rows are dropped when the label or the vector is null, an element is null or not a
    number, or the length is not the most common one (the shortest of equally common ones).
    """
    x = F.col(vector_col).cast("array<double>")
    whole = F.col("label").isNotNull() & x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v))
    sizes = table.where(F.col(vector_col).isNotNull()).groupBy(F.size(vector_col).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    width = common["size"] if common else 0
    rows = table.where(whole & (F.size(vector_col) == width))
    return rows.select(
        F.col(id_col).cast("long").alias("screening_id"), F.lit("label").alias("target"), F.col("label").cast("int").alias("label"),
        *[x[i].alias(f"f{i}") for i in range(width)],
    )


def vector_study(spark: SparkSession, folder: str, table: str, id_col: str, vector_col: str, models: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Nested cross-validation of the registry's models on a table of vectors: one row per model."""
    code = input_code(spark, [table_path(folder, table), table_path(folder, "model_grid")], {"models": models})
    run = f"{out_dir or job_dir(spark, 'vector_study', os.path.abspath(folder), table)}/{code}"
    rows = labelled_vectors(read_table(spark, folder, table), id_col, vector_col)
    features = [c for c in rows.columns if c not in ("screening_id", "target", "label")]
    cross_validate(spark, run, lambda: rows, ["label"], features, read_table(spark, folder, "model_grid"), models, CONTINUOUS_TRAINERS)
    return study_rows(spark, run).drop("target", "inner_score_mean")


def embedding_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the models tells the labels of the shared embeddings apart best."""
    return vector_study(spark, folder, "embeddings", "vec_id", "embedding")


def speech_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the models recognises the impairment class from the features of a recording best."""
    return vector_study(spark, folder, "speech_vectors", "recording_id", "vector")
