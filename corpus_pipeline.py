"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it kept. Between stages the documents are
written as Parquet, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import language, line_dedup, near_dup, packing, secret_scan
from foldwise.llm.common import text_code, written
from foldwise.llm.queries import tokenizer_file
from foldwise.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought in line with a changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language read from the text; documents without any go."""
    found = language.identify(docs, language.learn(docs))
    known = found.where(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out repeated lines; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    return _with_text(cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and repeated rows once.

    Documents without words and those without an id count as in
    :func:`foldwise.llm.near_dup.near_duplicates`.
    """
    found = near_dup.near_duplicates(docs).where("kept").select(F.xxhash64("doc_id", F.lit(1), "code").alias("__key"), F.col("code").alias("__code"))
    kept = written(found.groupBy("__key", "__code").agg(F.count("*").alias("__rows")), "pipeline")
    keyed = docs.withColumn("__code", text_code()).withColumn("__key", F.xxhash64("doc_id", F.lit(1), "__code"))
    # The kept keys are hashed, so that whole texts need no sorting.
    rows = keyed.join(kept.drop("__rows").hint("shuffle_hash"), ["__key", "__code"], "left_semi")
    if not kept.where("__rows > 1").isEmpty():
        rows = rows.dropDuplicates(["__key", "__code"])
    return rows.select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the text by a mark; every document stays."""
    found = secret_scan.find_secrets(docs)
    return _with_text(found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in training sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
