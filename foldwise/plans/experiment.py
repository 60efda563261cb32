"""The study: nested cross-validation of every model on every target.

``run_study`` loads and validates the screenings (curated and quarantine
tables), profiles them, runs nested cross-validation for each model on the
chosen targets with shared folds, and writes its predictions, tuning scores
and warnings in the same layout as a logged scoring run
(``fold_predictions``, ``tuning_log``, ``model_grid``). Every report job of
``reports`` and ``logged_run`` can then read the study folder directly.

Each finished (target, model) result is committed as soon as it completes, in a
folder named after the input files and the parameters; a rerun reuses committed
results, computes the missing ones, and writes the reports once all exist.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models import dummy as dummy_model
from foldwise.models import knn as knn_model
from foldwise.models import linear, tree
from foldwise.operators import curate, features, folds, nested, profile, selection
from foldwise.session import job_dir
from foldwise.sinks.results import ResultStore, input_code
from foldwise.sinks.tables import written
from foldwise.sources.tables import ITEMS, MODEL_ORDER, TARGETS, Tables, table_path

CAND = nested.CAND


def _dummy(spark, train, test, keys, feats, cands):
    return dummy_model.drawn_rows(train, test, keys).withColumn(CAND, F.lit(1))


def _as_float(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _linear(kind):
    def run(spark, train, test, keys, feats, cands):
        cc = [{k: _as_float(v) for k, v in c.items()} for c in cands]
        if kind == "logistic":
            return linear.logistic(spark, train, test, keys, feats, cc)
        if kind == "svm_linear":
            return linear.linear_svm(spark, train, test, keys, feats, cc)
        return linear.rbf_svm(spark, train, test, keys, feats, cc)

    return run


def _tree(spark, train, test, keys, feats, cands):
    cc = [
        {"max_depth": None if c.get("max_depth") in (None, "None") else int(c["max_depth"]),
         "min_samples_leaf": int(c.get("min_samples_leaf", 1))}
        for c in cands
    ]
    return tree.tree_classifier(spark, train, test, keys, feats, cc)


def _knn(spark, train, test, keys, feats, cands):
    cc = [
        {"n_neighbors": int(c.get("n_neighbors", 5)), "weights": c.get("weights", "uniform"), "metric": c.get("metric", "euclidean")}
        for c in cands
    ]
    return knn_model.knn(spark, train, test, keys, feats, cc)


TRAINERS = {
    "dummy": _dummy,
    "logistic": _linear("logistic"),
    "svm_linear": _linear("svm_linear"),
    "svm_rbf": _linear("svm_rbf"),
    "tree": _tree,
    "knn": _knn,
}


def model_candidates(model_grid: DataFrame) -> dict[str, list[tuple[int, dict, list]]]:
    """Candidates per model from the registry: (cand_ord, settings, params array)."""
    out: dict[str, list] = {}
    for r in selection.candidate_grid(model_grid).orderBy("model_ord", "cand_ord").collect():
        params = [(p["name"], p["value"]) for p in r["params"]]
        out.setdefault(r["model_key"], []).append((r["cand_ord"], dict(params), params))
    return out


def most_neighbours(cands: dict[str, list[tuple[int, dict, list]]], models: list[str] | None = None) -> int:
    """The most neighbours that a candidate asks for; 0 if nearest neighbours aren't among the models."""
    if models is not None and "knn" not in models:
        return 0
    return max((int(c.get("n_neighbors", 5)) for _, c, _ in cands.get("knn", [])), default=0)


def run_study(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    targets: list[str] | None = None,
    models: list[str] | None = None,
    max_outer: int = 5,
    max_inner: int = 3,
    outer_seed: int = 42,
    inner_seed: int = 123,
    variant: str = "base",
    use_interactions: bool = False,
    group_rare: int | None = None,
) -> str:
    """Run (or resume) the study; return the folder holding its run tables."""
    t = Tables(spark, folder)
    targets = list(TARGETS if targets is None else targets)
    params = dict(targets=targets, models=models, max_outer=max_outer, max_inner=max_inner, outer_seed=outer_seed,
                  inner_seed=inner_seed, variant=variant, fe=use_interactions, group=group_rare)
    paths = [table_path(folder, n) for n in ("screenings", "stage_groupings", "item_groups", "model_grid")]
    run = f"{out_dir or job_dir(spark, 'study', os.path.abspath(folder))}/{input_code(spark, paths, params)}"
    feats = list(ITEMS)
    specs = features.interaction_spec_list(t.item_groups) if use_interactions else []

    def labelled() -> DataFrame:
        checked = curate.validate(curate.latest_versions(t.screenings), t.stage_groupings)
        cols = t.screenings.columns
        c = written(spark, checked.where("valid").select(*cols), f"{run}/curated")
        written(spark, checked.where(~F.col("valid")).select(*cols, "reason"), f"{run}/quarantine")
        written(spark, profile.dataset_quality(t.screenings), f"{run}/profile/quality")
        if specs:
            c = c.select("*", *features.interaction_columns(specs))
        rows = features.prepare_xy(c, targets, feats + [n for _, _, n in specs])
        if group_rare is None:
            return rows
        grouped = features.group_rare_classes(rows.where(F.col("target") == "stage"), group_rare)
        grouped = grouped.withColumn("label", F.col("grouped_label")).drop("grouped_label")
        return rows.where(F.col("target") != "stage").unionByName(grouped)

    cross_validate(spark, run, labelled, targets, feats + [n for _, _, n in specs], t.model_grid, models, TRAINERS, variant,
                   max_outer, max_inner, outer_seed, inner_seed, pass_fail=True)
    return run


def cross_validate(
    spark: SparkSession,
    run: str,
    labelled: Callable[[], DataFrame],
    targets: list[str],
    feats: list[str],
    grid: DataFrame,
    models: list[str] | None = None,
    trainers: dict = TRAINERS,
    variant: str = "base",
    max_outer: int = 5,
    max_inner: int = 3,
    outer_seed: int = 42,
    inner_seed: int = 123,
    pass_fail: bool = False,
) -> None:
    """Nested cross-validation of the registry's models, laid out in ``run`` as a scoring run.

    ``labelled`` gives one row per (screening_id, target) with label and features; it is
    called only if the run has no folds yet. A model takes all targets that lack its
    result in one batch, and each (target, model) result is committed on its own. After a
    stop only missing results are computed; a rerun of a complete run computes nothing.
    If all features are pass/fail, models train on counted answers.
    """
    store = ResultStore(spark, run)
    if "all" in store.finished("(published)"):
        return
    cands = model_candidates(grid)
    if not store.prepared():
        rows = labelled()
        dist = written(spark, profile.class_distribution(rows), f"{run}/profile/class_distribution")
        plan = written(spark, folds.fold_plan(dist, max_outer, max_inner), f"{run}/fold_plan")
        with_folds = written(spark, nested.outer_folds(rows, plan, outer_seed), f"{run}/outer_folds")
        if pass_fail:
            *_, rows, warns = nested.counted_splits(with_folds, feats, f"{run}/splits", most_neighbours(cands, models), max_inner, inner_seed)
        else:
            train, rows, warns = nested.nested_splits(with_folds, max_inner, inner_seed)
            written(spark, train, f"{run}/splits/train")
            written(spark, rows, f"{run}/splits/test")
        if "dummy" in cands and (models is None or "dummy" in models):
            written(spark, rows.select("target", nested.OUTER, nested.INNER, "screening_id", "label"), f"{run}/splits/rows")
        written(spark, warns, f"{run}/warnings_by_fold")
        store.mark_prepared()
    usable = {r[0] for r in grid.where("implemented").select("model_key").distinct().collect()} & set(trainers)
    models = [m for m in sorted(cands, key=lambda m: (m not in MODEL_ORDER, MODEL_ORDER.index(m) if m in MODEL_ORDER else 0, m)) if models is None or m in models]
    for m in models:
        missing = [t for t in targets if t not in store.finished(m)]
        if m not in usable or not missing:
            continue
        parts = [f"{run}/splits/train", f"{run}/splits/{'rows' if m == 'dummy' else 'test'}", f"{run}/outer_folds"]
        train, test, held_out = (spark.read.parquet(part).where(F.col("target").isin(missing)) for part in parts)
        settings = spark.createDataFrame([(i, p) for i, _, p in cands[m]], "cand_ord int, params array<struct<name:string,value:string>>")
        outer, scores = nested.nested_cv(spark, train, test, trainers[m], feats, [c for _, c, _ in cands[m]], by_row=m == "dummy", held_out=held_out)
        scores = scores.join(F.broadcast(settings), CAND).withColumnRenamed(nested.OUTER, "fold")
        won = scores.where("chosen").select("target", "fold", CAND, selection.params_text(F.col("params")).alias("params_text"), "inner_score")
        store.commit(m, missing, {"predictions": outer, "tuning": scores, "selection": won})
    _publish(spark, run, store, models, targets, variant, grid)
    store.commit("(published)", ["all"], {})


def _publish(spark: SparkSession, run: str, store: ResultStore, models: list[str], targets: list[str], variant: str, grid: DataFrame) -> None:
    """Lay the finished results out as a scoring run: fold_predictions, tuning_log, model_grid."""
    predictions, tuning, won = (store.read(n, models, targets) for n in ("predictions", "tuning", "selection"))
    whole = lambda c: F.col(c).cast("int").alias(c)
    if predictions is not None:
        own = ["target", "model_key", whole("fold")]
        named = F.lit(variant).alias("variant")
        predictions.select("screening_id", named, *own, whole("label"), whole("pred"), F.current_timestamp().alias("scored_at")).write.mode(
            "overwrite").parquet(f"{run}/fold_predictions.parquet")
        tuning.select(named, *own, whole(CAND), "params", F.col("inner_score").cast("double"), F.lit(None).cast("double").alias("fit_seconds")).write.mode(
            "overwrite").parquet(f"{run}/tuning_log.parquet")
        won.select(*own, whole(CAND), "params_text", "inner_score").write.mode("overwrite").parquet(f"{run}/selection")
    grid.where(F.col("model_key").isin(models)).write.mode("overwrite").parquet(f"{run}/model_grid.parquet")
    ran = spark.createDataFrame([(m,) for m in models], "model_key string")
    spark.read.parquet(f"{run}/warnings_by_fold").join(F.broadcast(ran), how="cross").write.mode("overwrite").parquet(f"{run}/warnings")


def study_summary(spark: SparkSession, run: str) -> DataFrame:
    """One row per (target, model_key) of a finished study."""
    from foldwise.operators import metrics

    t = Tables(spark, run)
    preds = metrics.logged_predictions(t.fold_predictions)
    winners = selection.tuning_selection(t.tuning_log)
    summary = metrics.icn_normalized(metrics.cv_summary(preds, winners))
    bias = metrics.selection_bias(metrics.fold_metrics(preds), winners).select(
        "variant", "target", "model_key", "selection_bias"
    ).dropDuplicates(["variant", "target", "model_key"])
    bpm = selection.best_params_mode(winners)
    names = t.model_grid.select("model_key", "implemented").dropDuplicates(["model_key"])
    keys = ["variant", "target", "model_key"]
    return summary.join(bias, keys, "left").join(bpm, keys, "left").join(names, "model_key", "left")


SUMMARY_COLUMNS = [
    "target", "model_key", "status", "n_min", "k_outer", "accuracy_mean", "balanced_accuracy_mean",
    "precision_macro_mean", "recall_macro_mean", "f1_macro_mean", "f1_macro_std", "inner_score_mean",
    "selection_bias", "icn_raw", "icn", "best_params_mode",
]


def write_study_reports(spark: SparkSession, run: str) -> None:
    """Summary CSV, JSON records, detail tables and the warnings log of a finished study."""
    from foldwise.plans import reports
    from foldwise.sinks.reports import write_text_lines

    reports.summary_csv(spark, run, f"{run}/reports")
    reports.results_json(spark, run, f"{run}/reports")
    reports.detail_tables(spark, run, f"{run}/reports")
    t = Tables(spark, run)
    lines = reports.warning_lines(spark.read.parquet(f"{run}/warnings"), t.model_grid)
    if lines.limit(1).count() == 0:
        lines = spark.createDataFrame([(1, reports.NO_WARNINGS)], "line_no int, line string")
    write_text_lines(lines, f"{run}/reports/warnings")


def study_rows(spark: SparkSession, run: str) -> DataFrame:
    """One row per target and model asked for; those not implemented have no metrics."""
    grid = Tables(spark, run).model_grid.select("model_key", F.col("implemented").alias("_usable")).distinct()
    plan = spark.read.parquet(f"{run}/fold_plan").select("target", "n_min", "k_outer")
    asked = plan.join(F.broadcast(grid), how="cross")
    found = study_summary(spark, run).select("target", "model_key", *SUMMARY_COLUMNS[5:])
    known = F.col("_usable") & F.col("model_key").isin(list(TRAINERS))
    return asked.join(found, ["target", "model_key"], "left").select(
        "target",
        "model_key",
        F.when(known, F.lit("implemented")).otherwise(F.lit("not implemented")).alias("status"),
        F.col("n_min").cast("bigint"),
        F.col("k_outer").cast("int"),
        *SUMMARY_COLUMNS[5:],
    )


def screening_experiment(spark: SparkSession, folder: str, out_dir: str | None = None, **params) -> DataFrame:
    """The whole study on the base variant: one row per (target, model_key)."""
    run = run_study(spark, folder, out_dir, **params)
    store = ResultStore(spark, run)
    if not store.finished("(reports)"):
        write_study_reports(spark, run)
        written(spark, study_rows(spark, run), f"{run}/summary")
        store.commit("(reports)", ["all"], {})
    return spark.read.parquet(f"{run}/summary")


def nested_cv_job(spark: SparkSession, folder: str, target: str = "stage", model_key: str = "knn", out_dir: str | None = None) -> DataFrame:
    """Nested cross-validation of one model on one target: its out-of-fold predictions."""
    run = run_study(spark, folder, out_dir, targets=[target], models=[model_key])
    return Tables(spark, run).fold_predictions.select("target", "model_key", "screening_id", "fold", "label", "pred")


def grid_search(spark: SparkSession, folder: str, models: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Inner score of every candidate of every model on the logged run's outer training splits.

    Outer folds are those of the logged run (variant base); inner folds,
    scaling and weights are refitted on each inner training part, and the
    chosen candidate is refitted on the whole outer training split (its
    held-out predictions are written beside the scores).
    """
    from foldwise.plans.screening import outer_split_rows

    t = Tables(spark, folder)
    cands = model_candidates(t.model_grid)
    models = [m for m in MODEL_ORDER if m in cands and (models is None or m in models)]
    run = out_dir or job_dir(spark, "grid_search", os.path.abspath(folder))
    with_folds = written(spark, outer_split_rows(t), f"{run}/outer_folds")
    train, test, rows, _ = nested.counted_splits(with_folds, list(ITEMS), f"{run}/splits", most_neighbours(cands, models))
    out = None
    for m in models:
        asked = rows if m == "dummy" else test
        outer, scores = nested.nested_cv(spark, train, asked, TRAINERS[m], list(ITEMS), [x[1] for x in cands[m]], by_row=m == "dummy", held_out=with_folds)
        outer.write.mode("overwrite").parquet(f"{run}/refit/model_key={m}")
        s = written(spark, scores, f"{run}/scores/model_key={m}").select(
            "target", F.col(nested.OUTER).cast("int").alias("fold"), F.lit(m).alias("model_key"),
            F.col(CAND).cast("int"), "inner_score", "chosen",
        )
        out = s if out is None else out.unionByName(s)
    return out


def experiment_resume(spark: SparkSession, folder: str, out_dir: str | None = None, **params) -> DataFrame:
    """The study, resumed: results already stored for this input and these parameters are reused.

    The result folder is named after the input files and the parameters. A rerun after a
    stop computes only the (target, model) pairs without a committed result, and a rerun
    after a complete run only reads what is stored.
    """
    return screening_experiment(spark, folder, out_dir, **params)
