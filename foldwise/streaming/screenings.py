"""Keeping each screening's latest version as records arrive.

Three entry points share one rule: a record replaces the stored one only when
its version is higher; equal or lower versions and exact repeats change
nothing, so a replayed batch is a no-op.

- ``upsert_batches``: batch merge into a stored table.
- ``stream_latest``: Structured Streaming ingest. Each micro-batch adds the
  changed screenings to a table that is merged when read (``sinks.latest``).
- ``stream_stage_counts``: streaming count per (site, month, stage) that
  follows corrections: the same kind of table remembers the group of each
  screening's latest version, so a new version takes it out of the old group.
  A replayed batch rebuilds the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sinks.latest import changes, read_latest, write_changes
from foldwise.sources.tables import SCREENINGS_SCHEMA

COLS = [f.name for f in SCREENINGS_SCHEMA.fields]


def stored_summary(stored: DataFrame) -> DataFrame:
    return stored.select("screening_id", "version", "received_at", F.size("versions").cast("int").alias("n_versions"))


def upsert_batches(spark: SparkSession, screenings: DataFrame, store: str, cuts: list, replay_last: bool = True) -> DataFrame:
    """Merge ``screenings`` cut at ``cuts`` (received_at bounds) in arrival order.

    Each batch adds its changes to the table under ``store``, a folder not used before;
    nothing stored is rewritten. With ``replay_last`` the last batch is merged a second
    time, which must change nothing.
    """
    bounds = [None, *cuts, None]
    batches = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("received_at") < F.lit(hi))
        batches.append(screenings.where(cond))
    if replay_last:
        batches.append(batches[-1])
    for i, batch in enumerate(batches):
        write_changes(spark, store, i, changes(batch, COLS))
    return read_latest(spark, store).select("row.*", "versions")


# ---- streaming ingest -------------------------------------------------------


def stream_latest(
    spark: SparkSession,
    source_dir: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the ingest stream over every file now in ``source_dir``, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    micro-batch; a micro-batch that was written but not committed is written
    again to its own folder.
    """
    reader = spark.readStream.schema(SCREENINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(source_dir)
    q = (
        src.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_changes(spark, store, batch_id, changes(df, COLS)))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    rows = read_latest(spark, store, ["version", "received_at"])
    return rows.select("screening_id", "row.version", "row.received_at", F.size("versions").alias("n_versions"))


# ---- streaming stage counts -------------------------------------------------

def utc_month(ts: str) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))
    return F.trunc(day, "month")


GROUP = ["site_code", "month", "stage"]


def latest_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Screenings per group, each counted where the highest version received so far puts it."""
    rows = read_latest(spark, counts_dir).select("row.*")
    return rows.groupBy(*GROUP).agg(F.count("*").alias("n_screenings"))


def stream_stage_counts(
    spark: SparkSession,
    source_dir: str,
    counts_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the stage-count stream over every file now in ``source_dir``, then stop."""
    reader = spark.readStream.schema(SCREENINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(source_dir).select(
        "screening_id", "version", "site_code", utc_month("assessed_at").alias("month"), "stage"
    )
    q = (
        src.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_changes(spark, counts_dir, batch_id, changes(df, ["version", *GROUP])))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
