"""Remove lines that repeat earlier ones, judged by overlapping windows of three lines.

A window of three consecutive lines that occurs more than once in the corpus
stays where it comes first (smallest document id, then position). Every later
occurrence is covered, and lines covered by any window are removed, so one
common line alone is never reason enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import text_code, written

WINDOW = 3


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """First lines (from 0) of the later occurrences: ``doc_id``, ``code``, ``starts``."""
    lines = F.split("text", "\n", -1)
    texts = docs.select("doc_id", text_code().alias("code"), lines.alias("lines")).where(F.size("lines") >= window)
    # Two independent hashes stand for the three lines.
    window_at = lambda i: F.slice("lines", i + 1, window)
    rows = F.transform(F.sequence(F.lit(0), F.size("lines") - window), lambda i: F.struct(i.alias("line"), F.array_join(window_at(i), "\n").alias("words")))
    found = texts.select("doc_id", "code", F.explode(rows).alias("at")).where(F.col("at.words").rlike("\\S"))
    found = found.select("doc_id", "code", "at.line", F.xxhash64("at.words").alias("a"), F.xxhash64(F.lit(1), "at.words").alias("b"))
    found = written(found, "line_windows")
    place = F.struct("doc_id", "code", "line")
    first = found.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = written(first.where(F.col("first") != F.col("last")).select("a", "b", "first"), "line_windows")
    later = found.join(first, ["a", "b"]).where(place > F.col("first"))
    return later.groupBy("doc_id", "code").agg(F.collect_set("line").alias("starts"))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, plus ``n_lines`` and ``n_removed``.

    All rows and columns stay; a text whose every line repeats becomes empty.
    Texts that are null or have fewer than three lines are left as they are, and
    windows of blank lines never count. Rows that repeat id and text are one
    document and keep the same lines.
    """
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    cut = written(repeated_windows(docs, window), "line_windows").withColumnsRenamed({"doc_id": "__id", "code": "__cut", "starts": "__starts"})
    keyed = docs.withColumn("__code", text_code())
    # The cuts grow with the corpus, so they are never meant for a broadcast.
    cut = cut.hint("merge")
    joined = keyed.join(cut, keyed["doc_id"].eqNullSafe(cut["__id"]) & (keyed["__code"] == cut["__cut"]), "left")
    lines = F.split("text", "\n", -1)
    covered = F.flatten(F.transform("__starts", lambda s: F.sequence(s, s + window - 1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    text = F.when(F.col("__starts").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    removed = F.when(F.col("__starts").isNull(), 0).otherwise(F.size(F.array_distinct(covered)))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))
    return joined.select(*columns, text.alias("text"), n_lines.cast("long").alias("n_lines"), removed.cast("long").alias("n_removed"))
