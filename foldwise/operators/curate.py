"""Curation of the raw screening log.

The log holds one row per delivered version of a screening, with exact repeats,
corrections (higher versions) and dirty values. Curation keeps each screening's
highest version and validates that row only:

1. ``item``: every item is 0 or 1 (null, NaN and codes such as 9 fail);
2. ``stage``: the stage is 1 to 7;
3. ``regroup``: every regrouped label equals the grouping table's class for
   the row's stage.

The first failed check is the row's reason. Valid rows form the curated table;
invalid ones the quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.joins import broadcast_if_small
from foldwise.sources.tables import ITEMS, TARGETS

REGROUPED = TARGETS[1:]


def latest_versions(screenings: DataFrame) -> DataFrame:
    """One row per ``screening_id``: all columns of its highest version.

    A single aggregation by ``screening_id`` with map-side partial aggregation.
    Exact repeats collapse in it, since copies of a (screening_id, version)
    are equal rows.
    """
    cols = screenings.columns
    return (
        screenings.groupBy("screening_id")
        .agg(F.max_by(F.struct(*cols), F.col("version")).alias("_row"))
        .select("_row.*")
    )


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def validate(latest: DataFrame, stage_groupings: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` to each latest-version row."""
    mapping = (
        stage_groupings.where(F.col("target").isin(REGROUPED))
        .groupBy("stage")
        .pivot("target", REGROUPED)
        .agg(F.first("grouped_class"))
        .select(
            F.col("stage").alias("_map_stage"),
            *[F.col(t).alias(f"_map_{t}") for t in REGROUPED],
        )
    )
    joined = latest.join(
        broadcast_if_small(mapping, 10_000), F.col("stage") == F.col("_map_stage"), "left"
    )
    item_ok = _all([F.coalesce(F.col(c).isin(0.0, 1.0), F.lit(False)) for c in ITEMS])
    stage_ok = F.coalesce(F.col("stage").between(1, 7), F.lit(False))
    regroup_ok = _all(
        [F.coalesce(F.col(t) == F.col(f"_map_{t}"), F.lit(False)) for t in REGROUPED]
    )
    reason = (
        F.when(~item_ok, F.lit("item"))
        .when(~stage_ok, F.lit("stage"))
        .when(~regroup_ok, F.lit("regroup"))
    )
    return joined.select(*latest.columns, reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull()
    )


MODEL_COLUMNS = ["screening_id", "version", *ITEMS, *TARGETS]


def curated(screenings: DataFrame, stage_groupings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The curated table: the valid latest version of each screening.

    ``columns`` keeps only those columns (they must include the id, version,
    items and targets that validation reads); the latest-version aggregation
    packs whole rows, so pruning before it keeps wide free-text columns out of
    the shuffle.
    """
    if columns is not None:
        screenings = screenings.select(*columns)
    checked = validate(latest_versions(screenings), stage_groupings)
    return checked.where("valid").select(*screenings.columns)
