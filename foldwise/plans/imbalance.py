"""What balancing the classes brings to each kind of model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models import linear
from foldwise.models.threshold_tree import threshold_tree
from foldwise.operators.balance import undersampled, with_synthetic_rows
from foldwise.operators.metrics import fold_metrics
from foldwise.plans.classifiers import KEYS, outer_splits
from foldwise.session import checkpoint_root
from foldwise.sources.tables import ITEMS, Tables

MODELS = {"logistic": linear.logistic, "svm_linear": linear.linear_svm, "svm_rbf": linear.rbf_svm, "tree": threshold_tree}
TREATMENTS = ["none", "weights", "undersample", "smote"]


def treated_rows(train: DataFrame, keys: list[str], features: list[str], seed: int = 42) -> DataFrame:
    """The training rows under every treatment, which becomes a key of its own.

    ``class_weighted`` tells the trainers to weigh the classes; only 'weights' asks for it.
    """
    own = train.select(*keys, "label", "screening_id", *[F.col(c).cast("double").alias(c) for c in features])
    tables = dict(zip(TREATMENTS, [own, own, undersampled(own, keys, seed), with_synthetic_rows(own, keys, features, seed)]))
    out = None
    for name, rows in tables.items():
        rows = rows.withColumns({"treatment": F.lit(name), "class_weighted": F.lit(name == "weights")})
        out = rows if out is None else out.unionByName(rows)
    return out


def imbalance_study(spark: SparkSession, folder: str, seed: int = 42, models: list[str] | None = None) -> DataFrame:
    """Scores of four models trained on the classes as they are, weighted, cut down and filled up.

    All treatments of a (target, fold) are tested on the same untouched rows.
    ``rare_recall`` is the pooled recall of the class with the fewest test rows.
    """
    checkpoint_root(spark)
    train, test = outer_splits(Tables(spark, folder))
    train, test = train.checkpoint(), test.checkpoint()
    rows = treated_rows(train, KEYS, ITEMS, seed).checkpoint()
    keys = [*KEYS, "treatment"]
    asked = test.withColumn("treatment", F.explode(F.array(*map(F.lit, TREATMENTS))))
    preds = None
    for name in models or MODELS:
        own = MODELS[name](spark, rows, asked, keys, ITEMS).select(*keys, "screening_id", "pred", F.lit(name).alias("model_key"))
        preds = own if preds is None else preds.unionByName(own)
    labels = test.select(*KEYS, "screening_id", "label")
    group = ["target", "model_key", "treatment"]
    cells = preds.join(labels, [*KEYS, "screening_id"]).groupBy(*group, "train_fold", "label", "pred").agg(F.count("*").alias("n")).checkpoint()
    means = fold_metrics(cells, group, "train_fold", "n").groupBy(*group).agg(
        *[F.avg(m).alias(f"{m}_mean") for m in ("accuracy", "balanced_accuracy", "f1_macro")])
    classes = cells.groupBy(*group, "label").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("label") == F.col("pred"), F.col("n")).otherwise(0)).alias("right"))
    rare = classes.groupBy(*group).agg(F.min_by(F.col("right") / F.col("n"), F.struct("n", "label")).alias("rare_recall"))
    sizes = rows.groupBy("target", "treatment").agg(F.count("*").alias("train_rows"))
    return means.join(rare, group).join(F.broadcast(sizes), ["target", "treatment"]).select(
        *group, "train_rows", "accuracy_mean", "balanced_accuracy_mean", "f1_macro_mean", "rare_recall")
