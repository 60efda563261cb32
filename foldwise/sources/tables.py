"""Declared schemas and readers for the screening log and the logged run tables.

Readers take a folder holding one Parquet file (or folder) per table, named
``<table>.parquet``, and always apply the declared schema: nothing is inferred,
so a changed upstream type fails early instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 15 pass/fail items of a screening, in item order.
ITEMS = [
    "t_day", "t_month", "t_year", "t_season",
    "p_country", "p_city", "p_street", "p_floor",
    "r_given_name", "r_family_name", "r_street_kind", "r_street_name",
    "r_house_number", "r_town", "r_province",
]

# The base stage and its five regroupings, in target order.
TARGETS = ["stage", "stage_r1", "stage_r2", "stage_r3", "stage_r4", "stage_r5"]

# Fixed model order, used for pairing and tie-breaks.
MODEL_ORDER = ["dummy", "logistic", "svm_linear", "svm_rbf", "tree", "knn"]

SCREENINGS_SCHEMA = T.StructType(
    [
        T.StructField("screening_id", T.LongType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("site_code", T.StringType(), False),
        T.StructField("patient_ref", T.StringType(), False),
        T.StructField("assessed_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in ITEMS]
    + [T.StructField(c, T.IntegerType(), True) for c in TARGETS]
    + [T.StructField("examiner_notes", T.StringType(), True)]
)

FOLD_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("screening_id", T.LongType(), False),
        T.StructField("variant", T.StringType(), False),
        T.StructField("target", T.StringType(), False),
        T.StructField("model_key", T.StringType(), False),
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("label", T.IntegerType(), False),
        T.StructField("pred", T.IntegerType(), True),
        T.StructField("scored_at", T.TimestampType(), False),
    ]
)

PARAM_STRUCT = T.StructType(
    [T.StructField("name", T.StringType(), True), T.StructField("value", T.StringType(), True)]
)

TUNING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("variant", T.StringType(), False),
        T.StructField("target", T.StringType(), False),
        T.StructField("model_key", T.StringType(), False),
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("cand_ord", T.IntegerType(), False),
        T.StructField("params", T.ArrayType(PARAM_STRUCT, True), False),
        T.StructField("inner_score", T.DoubleType(), False),
        T.StructField("fit_seconds", T.DoubleType(), True),
    ]
)

FOLD_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType(), False),
        T.StructField("model_key", T.StringType(), False),
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("class_label", T.IntegerType(), False),
        T.StructField("versus_label", T.IntegerType(), True),
        T.StructField("term", T.StringType(), False),
        T.StructField("center", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), True),
        T.StructField("weight", T.DoubleType(), False),
    ]
)

MODEL_GRID_SCHEMA = T.StructType(
    [
        T.StructField("model_key", T.StringType(), False),
        T.StructField("model_ord", T.IntegerType(), False),
        T.StructField("display_name", T.StringType(), False),
        T.StructField("implemented", T.BooleanType(), False),
        T.StructField("param_name", T.StringType(), True),
        T.StructField("param_values", T.ArrayType(T.StringType(), True), True),
    ]
)

ITEM_GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType(), False),
        T.StructField("item_ord", T.IntegerType(), False),
        T.StructField("group_name", T.StringType(), False),
        T.StructField("group_ord", T.IntegerType(), False),
        T.StructField("abbrev", T.StringType(), False),
    ]
)

STAGE_GROUPINGS_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType(), False),
        T.StructField("stage", T.IntegerType(), False),
        T.StructField("grouped_class", T.IntegerType(), False),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType(), True),
        T.StructField("embedding", T.ArrayType(T.FloatType(), True), True),
        T.StructField("label", T.IntegerType(), True),
    ]
)

SCHEMAS = {
    "screenings": SCREENINGS_SCHEMA,
    "fold_predictions": FOLD_PREDICTIONS_SCHEMA,
    "tuning_log": TUNING_LOG_SCHEMA,
    "fold_models": FOLD_MODELS_SCHEMA,
    "model_grid": MODEL_GRID_SCHEMA,
    "item_groups": ITEM_GROUPS_SCHEMA,
    "stage_groupings": STAGE_GROUPINGS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).screenings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
