"""A stored table of the latest version of each screening, filled by micro-batches.

Every batch writes a folder of its own and touches no other, so a stop at any point
loses nothing: the stream repeats an unfinished batch, which replaces that folder only.
Every ``MERGE_EVERY`` batches, all changes so far are also merged into one folder, so
readers open few files. Readers skip folders without Spark's mark of a finished write.

Rows have screening_id, ``row`` (a struct with the version) and ``versions``, those seen.
A table belongs to the checkpoint of its stream; start both anew together. Folders older
than the newest merged one are not read again and may be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 16
# Rows that one task groups, about; larger tables are dealt to more tasks.
ROWS_PER_TASK = 500_000


def dealt(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` with each screening's together, in so many parts that none grows with the table."""
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_PER_TASK))
    return rows.repartition(parts, "screening_id")


def finished(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Ascending batch numbers of the completely written folders ``<kind>_<number>``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path(root))] if fs.exists(path(root)) else []
    return sorted(int(n.rsplit("_", 1)[1]) for n in names if n.startswith(f"{kind}_") and fs.exists(path(f"{root}/{n}/_SUCCESS")))


def changes(batch: DataFrame, columns: list[str]) -> DataFrame:
    """What a batch says about each screening: the row of its highest version, and all its versions."""
    return dealt(batch, batch.count()).groupBy("screening_id").agg(
        F.max_by(F.struct(*columns), "version").alias("row"), F.collect_set("version").alias("versions"))


def _merged(spark: SparkSession, root: str, before: int | None = None, fields: list[str] | None = None) -> DataFrame | None:
    """The table from the newest merged folder (numbered below ``before``) and the batches after it.

    With ``fields``, which include the version, ``row`` has only these, so that less is shuffled.
    """
    bases = [b for b in finished(spark, root, "merged") if before is None or b < before][-1:]
    parts = [b for b in finished(spark, root, "batch") if b > (bases or [-1])[0]]
    folders = [f"{root}/merged_{b:08d}" for b in bases] + [f"{root}/batch_{b:08d}" for b in parts]
    if not folders:
        return None
    rows = spark.read.parquet(*folders)
    n_rows = rows.count()
    if fields:
        rows = rows.withColumn("row", F.struct(*[F.col(f"row.{c}") for c in fields]))
    return dealt(rows, n_rows).groupBy("screening_id").agg(
        F.max_by("row", "row.version").alias("row"), F.array_distinct(F.flatten(F.collect_list("versions"))).alias("versions"))


def write_changes(spark: SparkSession, root: str, batch_id: int, rows: DataFrame) -> None:
    """Store the changes of one batch; repeating a batch gives the same table."""
    rows.write.mode("overwrite").parquet(f"{root}/batch_{batch_id:08d}")
    if (batch_id + 1) % MERGE_EVERY == 0:
        _merged(spark, root, batch_id).write.mode("overwrite").parquet(f"{root}/merged_{batch_id:08d}")


def read_latest(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """The stored table, its rows with all or the given fields; fails if no batch was ever finished."""
    table = _merged(spark, root, fields=fields)
    if table is None:
        raise FileNotFoundError(f"no finished batch under {root}")
    return table
