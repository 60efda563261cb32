"""Validated load of a screening table from Parquet, CSV or JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from foldwise.sources.tables import SCREENINGS_SCHEMA

FORMATS = ("parquet", "csv", "json")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def load(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a screening table; an unknown format or a missing path is an error naming it."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {', '.join(FORMATS)}")
    if not _exists(spark, path):
        raise FileNotFoundError(f"screening table not found: {path}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def check_columns(spark: SparkSession, path: str, fmt: str, required: list[str]) -> DataFrame:
    """One row per required column: ord, column_name, present and 1-based position.

    Names must match exactly (case and spelling, no trimming). If any is
    absent, one error lists all absent names once the rows are built.
    """
    columns = load(spark, path, fmt).columns
    rows = [
        (i + 1, name, name in columns, columns.index(name) + 1 if name in columns else None)
        for i, name in enumerate(required)
    ]
    schema = T.StructType(
        [
            T.StructField("ord", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
            T.StructField("position", T.IntegerType(), True),
        ]
    )
    report = spark.createDataFrame(rows, schema)
    missing = [name for _, name, ok, _ in rows if not ok]
    if missing:
        raise ValueError(f"missing required column(s) in {path}: {', '.join(missing)}")
    return report


def load_validated(spark: SparkSession, path: str, fmt: str, required: list[str]) -> DataFrame:
    """Load and check the required columns, then apply the declared screening schema."""
    check_columns(spark, path, fmt, required)
    df = load(spark, path, fmt)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCREENINGS_SCHEMA.fields if f.name in df.columns])
