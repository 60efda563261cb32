"""Latest-version jobs: batch upsert and streams, including stops and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from foldwise.plans import streams, streams_sql
from foldwise.sinks import latest
from foldwise.streaming import scoring
from foldwise.streaming import screenings as st
from tests.conftest import assert_same_rows


def test_upsert_matches_sql(spark, mid_dir, tmp_path):
    df = streams.screening_upsert(spark, mid_dir, str(tmp_path / "store"))
    assert_same_rows(df, mid_dir, streams_sql.LATEST_VERSION_SQL)


def test_upsert_does_not_depend_on_cuts(spark, small_dir, tmp_path):
    src = spark.read.parquet(f"{small_dir}/screenings.parquet")
    a = st.upsert_batches(spark, src, str(tmp_path / "a"), [dt.datetime(2021, 6, 1)])
    b = st.upsert_batches(spark, src, str(tmp_path / "b"), [dt.datetime(2020, 1, 1), dt.datetime(2022, 3, 1), dt.datetime(2023, 1, 1)])
    assert sorted(st.stored_summary(a).collect()) == sorted(st.stored_summary(b).collect())


def _landing(spark, small_dir, path, n=6):
    src = spark.read.parquet(f"{small_dir}/screenings.parquet")
    src.repartitionByRange(n, "received_at").write.parquet(path)


def test_stream_ingest_survives_restart(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    _landing(spark, small_dir, landing)
    out = str(tmp_path / "run")
    # first run sees only part of the deliveries: a stop in the middle
    part = str(tmp_path / "landing_part")
    import os
    import shutil

    os.makedirs(part)
    parquet_files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    for f in parquet_files[:3]:
        shutil.copy(os.path.join(landing, f), part)
    st.stream_latest(spark, part, f"{out}/store", f"{out}/ck", 1)
    for f in parquet_files[3:]:
        shutil.copy(os.path.join(landing, f), part)
    st.stream_latest(spark, part, f"{out}/store", f"{out}/ck", 1)
    got = st.read_store(spark, f"{out}/store")
    assert_same_rows(got, small_dir, streams_sql.LATEST_VERSION_SQL)


def test_stage_counts_follow_corrections_and_restart(spark, small_dir, tmp_path):
    import os
    import shutil

    landing = str(tmp_path / "landing")
    _landing(spark, small_dir, landing)
    part = str(tmp_path / "part")
    os.makedirs(part)
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    out = str(tmp_path / "run")
    for f in files[:2]:
        shutil.copy(os.path.join(landing, f), part)
    st.stream_stage_counts(spark, part, f"{out}/counts", f"{out}/ck", 1)
    for f in files[2:]:
        shutil.copy(os.path.join(landing, f), part)
    st.stream_stage_counts(spark, part, f"{out}/counts", f"{out}/ck", 1)
    assert_same_rows(st.latest_counts(spark, f"{out}/counts"), small_dir, streams_sql.STAGE_COUNTS_SQL)


def test_stage_counts_keep_no_state_beside_the_table(spark, small_dir, tmp_path):
    land, out = str(tmp_path / "land"), tmp_path / "run"
    first = spark.read.parquet(f"{small_dir}/screenings.parquet").limit(1)
    found = []
    for version, stage in [(1, 2), (3, 4), (2, 5), (3, 4), (4, None)]:
        first.withColumn("version", F.lit(version)).withColumn("stage", F.lit(stage).cast("int")).write.mode("append").parquet(land)
        st.stream_stage_counts(spark, land, f"{out}/counts", f"{out}/ck")
        found.append([(r["stage"], r["n_screenings"]) for r in st.latest_counts(spark, f"{out}/counts").collect()])
    assert found == [[(2, 1)], [(4, 1)], [(4, 1)], [(4, 1)], [(None, 1)]]
    assert not (out / "ck" / "state").exists()


def _copy(files, target):
    import os
    import shutil

    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_scores_match_sql_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(latest, "MERGE_EVERY", 2)
    _landing(spark, small_dir, str(tmp_path / "all"))
    files = sorted((tmp_path / "all").glob("*.parquet"))
    models, groups = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("fold_models", "stage_groupings"))
    part, out = str(tmp_path / "part"), str(tmp_path / "run")
    _copy(files[:3], part)
    streams.stream_stage_scoring(spark, part, models, groups, out)
    _copy(files[3:], part)
    got = streams.stream_stage_scoring(spark, part, models, groups, out)
    assert_same_rows(got, small_dir, streams_sql.STAGE_SCORES_SQL)


def test_a_correction_takes_back_scores(spark, small_dir, tmp_path):
    models, groups = (spark.read.parquet(f"{small_dir}/{n}.parquet") for n in ("fold_models", "stage_groupings"))
    first = spark.read.parquet(f"{small_dir}/screenings.parquet").limit(1)
    for c in scoring.ITEMS:
        first = first.withColumn(c, F.lit(1.0))
    land, out = str(tmp_path / "land"), str(tmp_path / "run")
    counts = []
    for version, item in [(1, 1.0), (2, 9.0), (1, 1.0), (3, 0.0)]:
        first.withColumn("version", F.lit(version)).withColumn("t_day", F.lit(item)).write.mode("append").parquet(land)
        rows = streams.stream_stage_scoring(spark, land, models, groups, out).collect()
        counts.append((len(rows), {r["version"] for r in rows}))
    assert counts == [(6, {1}), (0, set()), (0, set()), (6, {3})]


def test_a_batch_that_fails_after_writing_is_repeated(spark, small_dir, tmp_path, monkeypatch):
    _landing(spark, small_dir, str(tmp_path / "land"))
    store, ck, real = str(tmp_path / "store"), str(tmp_path / "ck"), st.write_changes

    def stop(spark, root, number, rows):
        real(spark, root, number, rows)
        if number == 2:
            raise RuntimeError("stopped between writing and committing")

    monkeypatch.setattr(st, "write_changes", stop)
    with pytest.raises(Exception, match="stopped between"):
        st.stream_latest(spark, str(tmp_path / "land"), store, ck, 1)
    monkeypatch.setattr(st, "write_changes", real)
    monkeypatch.setattr(latest, "MERGE_EVERY", 3)
    st.stream_latest(spark, str(tmp_path / "land"), store, ck, 1)
    assert latest.finished(spark, store, "merged")
    assert_same_rows(st.read_store(spark, store), small_dir, streams_sql.LATEST_VERSION_SQL)


@pytest.mark.parametrize("stored", [False, True])
def test_larger_tables_are_grouped_in_more_tasks(spark, tmp_path, monkeypatch, stored):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 100)
    batch = spark.range(5000).select(F.col("id").alias("screening_id"), F.lit(1).alias("version"))
    rows = latest.changes(batch, ["version"])
    if stored:
        latest.write_changes(spark, str(tmp_path / "table"), 0, rows)
        rows = latest.read_latest(spark, str(tmp_path / "table"))
    assert rows.count() == 5000 and rows.rdd.getNumPartitions() == 50
