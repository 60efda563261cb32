"""Writers for tables that later steps or other jobs read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what a previous run wrote there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the table read back, which cuts its lineage."""
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
