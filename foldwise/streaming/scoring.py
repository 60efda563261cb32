"""Expected stages of screenings as they arrive, from stored logistic fold models.

The test has 15 pass/fail items, so there are only 32,768 ways to answer it. Each is
scored once when the stream starts; arriving screenings look their classes up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sinks.latest import changes, read_latest, write_changes
from foldwise.sources.tables import ITEMS, SCREENINGS_SCHEMA

INTERCEPT = "(intercept)"


def answer_code(items: list[str] = ITEMS) -> Column:
    """The answers as one number, item i being bit i; null unless all items are 0 or 1."""
    known = F.lit(True)
    for c in items:
        known = known & F.coalesce(F.col(c).isin(0.0, 1.0), F.lit(False))
    return F.when(known, sum((F.col(c).cast("long") * 2**i for i, c in enumerate(items)), F.lit(0).cast("long")))


def scored_answers(fold_models: DataFrame, stage_groupings: DataFrame, items: list[str] = ITEMS) -> DataFrame:
    """Every possible set of answers with its ``scores``: target, pred and votes of each target.

    A fold's model predicts the class with the highest score (rounded to 9 decimals, ties to
    the lowest label); a model with one head predicts the target's other class at 0 or less.
    ``pred`` is the class that most folds predict, ties to the lowest, and ``votes`` their number.
    """
    spark = fold_models.sparkSession
    slope, own = F.col("weight") / F.col("scale"), F.col("term") != INTERCEPT
    nth = F.array_position(F.array(*[F.lit(c) for c in items]), F.col("term")).cast("int") - 1
    heads = fold_models.where("model_key = 'logistic'").groupBy("target", "fold", "class_label").agg(
        F.sum(F.when(own, -slope * F.col("center")).otherwise(F.col("weight"))).alias("base"),
        F.collect_list(F.when(own, F.struct(nth.alias("nth"), slope.alias("slope")))).alias("slopes"))
    classes = stage_groupings.groupBy("target").agg(F.array_sort(F.collect_set("grouped_class")).alias("classes"))
    models = heads.groupBy("target", "fold").agg(F.collect_list(F.struct("class_label", "base", "slopes")).alias("heads")).join(classes, "target")

    bits = F.array(*[F.col("id").bitwiseAND(2**i) != 0 for i in range(len(items))]).alias("passed")
    sheets = spark.range(2 ** len(items)).select(F.col("id").alias("answers"), bits)
    score = lambda h: F.round(F.aggregate(h["slopes"], h["base"], lambda s, t: s + F.when(F.get("passed", t["nth"]), t["slope"]).otherwise(0.0)), 9)
    best = F.array_max(F.transform("heads", lambda h: F.struct(score(h).alias("score"), (-h["class_label"]).alias("less"))))
    first = -F.col("best.less")
    other = F.get(F.filter("classes", lambda c: c != first), F.lit(0))
    pred = F.when((F.size("heads") > 1) | (F.col("best.score") > 0), first).otherwise(other)
    folds = sheets.join(F.broadcast(models), how="cross").withColumn("best", best).select("answers", "target", pred.cast("int").alias("pred"))
    votes = folds.groupBy("answers", "target", "pred").agg(F.count("*").cast("int").alias("votes"))
    won = votes.groupBy("answers", "target").agg(F.max(F.struct("votes", (-F.col("pred")).alias("less"))).alias("won"))
    one = F.struct("target", (-F.col("won.less")).alias("pred"), F.col("won.votes").alias("votes"))
    return won.groupBy("answers").agg(F.collect_list(one).alias("scores"))


def stream_scores(spark: SparkSession, source_dir: str, scored: DataFrame, store: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Score every screening file now in ``source_dir`` that the checkpoint doesn't know, then stop.

    ``scored`` comes from :func:`scored_answers`; with one row per set of answers it is
    small enough to broadcast. Versions with unknown answers are stored without scores,
    so that they take back the scores of an earlier version.
    """
    reader = spark.readStream.schema(SCREENINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = reader.parquet(source_dir).select("screening_id", "version", answer_code().alias("answers"))
    rows = arrived.join(F.broadcast(scored), "answers", "left")
    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, number: write_changes(spark, store, number, changes(batch, ["version", "scores"])))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_scores(spark: SparkSession, store: str) -> DataFrame:
    """One row per scored screening and target: version, pred and votes."""
    table = read_latest(spark, store).select("screening_id", "row.version", F.explode("row.scores").alias("s"))
    return table.select("screening_id", "s.target", "version", "s.pred", "s.votes")
