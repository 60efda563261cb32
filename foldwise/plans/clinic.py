"""What clinics take from a study: stored models, rules, a shorter test, and its limits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models import fitted
from foldwise.operators import curate, metrics, ranking, selection
from foldwise.operators.short_form import eliminate
from foldwise.plans.classifiers import outer_splits, tree_nodes
from foldwise.plans.screening import labelled, outer_split_rows
from foldwise.session import job_dir
from foldwise.sinks.results import ResultStore
from foldwise.sinks.tables import written
from foldwise.sources.tables import ITEMS, MODEL_ORDER, TARGETS, Tables


def store_study_models(spark: SparkSession, folder: str, root: str) -> None:
    """Fit the settings that won each (target, model, fold) and store the models with their test ids."""
    t = Tables(spark, folder)
    train, test = outer_splits(t)
    train = written(spark, train, f"{root}/train")
    held = written(spark, test.select("target", F.col("train_fold").cast("int").alias("fold"), "screening_id"), f"{root}/held")
    won = selection.tuning_selection(t.tuning_log).where("variant = 'base'").select("target", "model_key", F.col("fold").cast("int"), "params_text")
    won = written(spark, won, f"{root}/won")
    texts = {(r["model_key"], f"{r['target']}|{r['fold']}"): r["params_text"] for r in won.collect()}
    store = ResultStore(spark, root)
    for model in [m for m in MODEL_ORDER if any(key[0] == m for key in texts)]:
        settings = {split: fitted.read_settings(text) for (m, split), text in texts.items() if m == model}
        rows = fitted.fit(spark, model, train, ["target", "train_fold"], ITEMS, settings)
        own = won.where(F.col("model_key") == model).drop("model_key")
        tables = {"models": rows.withColumn("target", F.split(fitted.SID, r"\|")[0]), "held": held.join(F.broadcast(own), ["target", "fold"])}
        store.commit(model, sorted({split.split("|")[0] for split in settings}), tables)


def rescore_stored(spark: SparkSession, root: str, rows: DataFrame, models: list[str] = MODEL_ORDER) -> DataFrame:
    """Held-out predictions of the stored models; ``rows`` has target, screening_id, label and items.

    Nothing is trained. A (target, model) that was never stored, or not completely, gives no rows.
    """
    store, keys, out = ResultStore(spark, root), ["target", "fold"], None
    for model in models:
        held = store.read("held", [model], TARGETS)
        if held is None:
            continue
        texts = held.select(*keys, "params_text").distinct().collect()
        settings = {f"{r['target']}|{r['fold']}": fitted.read_settings(r["params_text"]) for r in texts}
        test = held.join(rows, ["target", "screening_id"])
        stored = store.read("models", [model], TARGETS).select(fitted.COLUMNS)
        pred = fitted.predict(spark, model, stored, test, keys, ITEMS, settings)
        found = test.join(pred, [*keys, "screening_id"]).select("target", "model_key", "fold", "screening_id", F.col("label").cast("int"), "params_text", "pred")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return spark.createDataFrame([], "target string, model_key string, fold int, screening_id long, label int, params_text string, pred int")
    return out


def stored_study_rescore(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the study's fold models, then rebuild every held-out prediction from the store."""
    root = out_dir or job_dir(spark, "stored_study", os.path.abspath(folder))
    store_study_models(spark, folder, root)
    return rescore_stored(spark, root, outer_split_rows(Tables(spark, folder)).drop("fold"))


def winning_models(t: Tables) -> DataFrame:
    """The best model of each target in the logged run, with its most often chosen settings."""
    won = selection.tuning_selection(t.tuning_log.where("variant = 'base'"))
    summary = metrics.icn_normalized(metrics.cv_summary(metrics.logged_predictions(t.fold_predictions.where("variant = 'base'")), won))
    best = ranking.best_model_per_target(summary).select("target", "model_key")
    text = F.regexp_replace("best_params_mode", r" \(\d+/\d+\)$", "").alias("params_text")
    return best.join(selection.best_params_mode(won), ["target", "model_key"]).select("target", "model_key", text)


def score_unstaged_screenings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Classes of screenings whose stage was not recorded, by each target's winning model.

    The models are fitted on all curated rows, stored, and read back to predict.
    """
    t = Tables(spark, folder)
    root = out_dir or job_dir(spark, "unstaged", os.path.abspath(folder))
    won = winning_models(t).collect()
    checked = curate.validate(curate.latest_versions(t.screenings.select(*curate.MODEL_COLUMNS)), t.stage_groupings)
    unstaged = written(spark, checked.where("reason = 'stage'").select("screening_id", *ITEMS), f"{root}/unstaged")
    train, store, out = written(spark, labelled(t), f"{root}/train"), ResultStore(spark, root), None
    for model in sorted({r["model_key"] for r in won}):
        settings = {r["target"]: fitted.read_settings(r["params_text"]) for r in won if r["model_key"] == model}
        rows = fitted.fit(spark, model, train, ["target"], ITEMS, settings)
        store.commit(model, sorted(settings), {"models": rows.withColumn("target", F.col(fitted.SID))})
        texts = spark.createDataFrame([(r["target"], model, r["params_text"]) for r in won if r["model_key"] == model], "target string, model_key string, params_text string")
        asked = unstaged.join(F.broadcast(texts), how="cross")
        pred = fitted.predict(spark, model, store.read("models", [model], list(settings)).select(fitted.COLUMNS), asked, ["target"], ITEMS, settings)
        found = pred.join(F.broadcast(texts), "target").select("screening_id", "target", "model_key", "params_text", "pred")
        out = found if out is None else out.unionByName(found)
    return written(spark, out, f"{root}/predictions")


def tree_rules(spark: SparkSession, folder: str, max_depth: int = 4) -> DataFrame:
    """Every leaf of each target's tree as an if-then rule, with its support and confidence."""
    t = Tables(spark, folder)
    nodes = tree_nodes(spark, folder, max_depth).checkpoint()
    # From a leaf up to the root: the parent of node n is n / 2, and n is odd for passed items.
    leaves = nodes.where("split_item is null").select("target", "node_id", "pred", F.col("n_rows").alias("support"), "depth")
    steps = leaves.where("depth > 0").select("target", "node_id", F.explode(F.sequence(F.lit(0), F.col("depth") - 1)).alias("up"))
    below = F.expr("shiftright(node_id, up)")
    steps = steps.select("target", F.col("node_id").alias("leaf"), "up", F.shiftright(below, 1).alias("node_id"), (below % 2).alias("answer"))
    parts = steps.join(F.broadcast(nodes.select("target", "node_id", "split_item")), ["target", "node_id"])
    part = F.struct((-F.col("up")).alias("nth"), F.concat_ws("=", "split_item", F.col("answer").cast("string")).alias("text"))
    rules = parts.groupBy("target", F.col("leaf").alias("node_id")).agg(F.array_join(F.array_sort(F.collect_list(part))["text"], " and ").alias("rule"))
    # Every distinct answer pattern walks down the tree, held as one small map per target.
    splits = nodes.where("split_item is not null").groupBy("target").agg(F.map_from_entries(F.collect_list(F.struct("node_id", "split_item"))).alias("splits"))
    patterns = labelled(t).groupBy("target", "label", *ITEMS).agg(F.count("*").alias("n")).join(F.broadcast(splits), "target", "left")
    answers = F.create_map(*[v for c in ITEMS for v in (F.lit(c), F.col(c).cast("long"))])
    rows = patterns.select("target", "label", "n", "splits", answers.alias("answers"))
    # The next node is unknown, and the walk stays, where the map has no split.
    down = lambda at, _: F.coalesce(2 * at + F.try_element_at("answers", F.try_element_at("splits", at)), at)
    at = rows.withColumn("node_id", F.aggregate(F.sequence(F.lit(1), F.lit(max_depth)), F.lit(1).cast("long"), down))
    counts = at.groupBy("target", "node_id", "label").agg(F.sum("n").alias("n"))
    right = counts.select("target", "node_id", F.col("label").alias("pred"), F.col("n").alias("right"))
    return leaves.join(F.broadcast(rules), ["target", "node_id"], "left").join(right, ["target", "node_id", "pred"], "left").select(
        "target", "node_id", F.coalesce("rule", F.lit("any")).alias("rule"), "pred", "support",
        (F.coalesce("right", F.lit(0)) / F.col("support")).alias("confidence"),
    )


def short_form_search(spark: SparkSession, folder: str) -> DataFrame:
    """How short the test can get: items dropped one by one, with the score of what is left."""
    t = Tables(spark, folder)
    items = [r["item"] for r in t.item_groups.orderBy("item_ord").collect()]
    return eliminate(spark, outer_split_rows(t), items)


def attainable_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """The highest accuracies that any rule on the items can reach, since equal answers were graded differently."""
    cells = labelled(Tables(spark, folder)).groupBy("target", "label", *ITEMS).agg(F.count("*").alias("n")).checkpoint()
    classes = cells.groupBy("target", "label").agg(F.sum("n").alias("support"))
    shared = cells.join(F.broadcast(classes), ["target", "label"])
    patterns = shared.groupBy("target", *ITEMS).agg(
        F.sum("n").alias("n"), F.count("*").alias("labels"), F.max("n").alias("right"), F.max(F.col("n") / F.col("support")).alias("share"))
    totals = classes.groupBy("target").agg(F.count("*").alias("k"))
    return patterns.groupBy("target").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_patterns"), F.sum(F.when(F.col("labels") > 1, F.col("n")).otherwise(0)).alias("mixed_rows"),
        (F.sum("right") / F.sum("n")).alias("max_accuracy"), F.sum("share").alias("_shares"),
    ).join(F.broadcast(totals), "target").select(
        "target", "n_rows", "n_patterns", "mixed_rows", "max_accuracy", (F.col("_shares") / F.col("k")).alias("max_balanced_accuracy"))
