"""Jobs that keep each screening's latest version: batch upsert and streams.

The streaming jobs read a landing folder of Parquet files (new deliveries of
the screening log) and keep their state under ``out_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import checkpoint_root, run_dir
from foldwise.sources.tables import Tables
from foldwise.streaming import scoring
from foldwise.streaming import screenings as st


def year_cuts(screenings: DataFrame) -> list[dt.datetime]:
    """Cut points at the start of every year the deliveries span (a one-row aggregate)."""
    r = screenings.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if r["lo"] is None:
        return []
    return [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in range(r["lo"].year + 1, r["hi"].year + 1)]


def screening_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the log in yearly batches of arrival (and replay the last one) into a stored table."""
    t = Tables(spark, folder)
    store = out_dir or run_dir(spark, "screening_upsert")
    src = t.screenings
    stored = st.upsert_batches(spark, src, store, year_cuts(src), replay_last=True)
    return st.stored_summary(stored)


def screening_stream_ingest(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream the landing folder into the latest-version store; return the store."""
    st.stream_latest(spark, landing_dir, f"{out_dir}/store", f"{out_dir}/checkpoint", max_files_per_trigger)
    return st.read_store(spark, f"{out_dir}/store")


def stream_stage_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream the landing folder into counts per (site, month, stage); return the counts."""
    st.stream_stage_counts(spark, landing_dir, f"{out_dir}/counts", f"{out_dir}/checkpoint", max_files_per_trigger)
    return st.latest_counts(spark, f"{out_dir}/counts")


def stream_stage_scoring(
    spark: SparkSession, landing_dir: str, fold_models: DataFrame, stage_groupings: DataFrame, out_dir: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream the landing folder into a table of expected classes per screening; return the table."""
    checkpoint_root(spark)
    scored = scoring.scored_answers(fold_models, stage_groupings).checkpoint()
    scoring.stream_scores(spark, landing_dir, scored, f"{out_dir}/scores", f"{out_dir}/checkpoint", max_files_per_trigger)
    return scoring.read_scores(spark, f"{out_dir}/scores")
