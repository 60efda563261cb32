"""Jobs over the corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import (
    bpe,
    centroids,
    language,
    lexical_search,
    line_dedup,
    merkle,
    near_dup,
    packing,
    repeats,
    secret_scan,
    sentencepiece_bpe,
    surrogates,
    top_k,
)
from foldwise.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    out = bpe.encode_decode(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return out.select("doc_id", "n_tokens", bpe.digest("ids").alias("ids_sha256"), bpe.digest("decoded").alias("decoded_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    out = packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the embedding table."""
    vectors = top_k.quantized(read_table(spark, sf_dir, "embeddings"))
    return top_k.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    out = line_dedup.remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_removed", "text")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and the places of all of them."""
    out = secret_scan.find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind_ord"] < len(kinds))
    return out.select("doc_id", *map(of, kinds), F.sha2(secret_scan.listed(base), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited form, with their likeness."""
    out = merkle.compare_with_edits(read_table(spark, sf_dir, "documents"))
    prints = [merkle.fingerprint(F.col("own")).alias("fingerprint"), merkle.fingerprint(F.col("edited_tree")).alias("edited_fingerprint")]
    return out.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *prints, "near_edited", "near_next")


def surrogate_documents(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced; without a ``key`` a fresh one is drawn."""
    return surrogates.replace_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"), key or secrets.token_hex(32))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it is the one to keep."""
    return near_dup.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=2).drop("code")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    out = language.identify(docs.select("doc_id", "text"), language.learn(docs))
    return out.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages of 50 words or more that earlier documents hold."""
    out = repeats.remove_repeats(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_in_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece token count of every document, and digests of the ids and of the decoded text."""
    out = sentencepiece_bpe.encode_decode(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return out.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), bpe.digest("decoded").alias("decoded_sha256"))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One of 40 clusters for every vector of 64 components, after five rounds."""
    out = centroids.cluster(centroids.quantized(read_table(spark, sf_dir, "embeddings"), 64), k=40, rounds=5, seed=2)
    return out.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroids.digest(F.col("centroid")).alias("centroid_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return lexical_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), 20)
