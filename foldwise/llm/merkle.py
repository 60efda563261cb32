"""Merkle fingerprints of documents.

Sentences are the leaves, paragraphs (lines) hash their sentences, sections hash
a run of paragraphs and the root hashes the sections. A section ends after a
paragraph whose hash ends in 0, so an inserted paragraph moves no other border.
Long sentences, and long texts without any sentence end, are several leaves; what
stands in front of a border decides on it, so an edit moves only the next ones.
Equal roots mean equal texts; below differing roots only the branches that differ
need a look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.common import text_code, written

SENTENCE_END = r"(?<=[.!?]) "

# Sentences from LONG characters on are cut where the hash of three characters
# says so, about once in BORDER characters, and after MOST where none does.
LONG = 100
BORDER = 32
LEAST, MOST = 20, 80
# Possible borders are marked by a line feed, which no sentence holds.
PIECE = rf"(?s).{{{LEAST},{MOST}}}?\n(?=.{{{LEAST}}})|.{{{MOST}}}(?=.{{{LEAST}}})|.+"


def _pieces(sentence: Column) -> Column:
    """A long sentence in pieces; all but the last end in a line feed, so they differ from sentences."""

    def marked(chars):
        border = lambda i, c: F.hash(F.get(chars, i - 2), F.get(chars, i - 1), c).bitwiseAND(BORDER - 1) == 0
        return F.array_join(F.transform(chars, lambda c, i: F.when(border(i, c), F.concat(c, F.lit("\n"))).otherwise(c)), "")

    text = F.transform(F.array(F.split(sentence, "")), marked)[0]
    cut = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.translate(p, "\n", ""))
    return F.split(F.array_join(cut, "\n"), r"(?<=\n)", -1)


def _leaves(paragraph: Column) -> Column:
    """The sentences of a paragraph in order, long ones in pieces."""
    return F.flatten(F.transform(F.split(paragraph, SENTENCE_END, -1), lambda s: F.when(F.length(s) < LONG, F.array(s)).otherwise(_pieces(s))))


def tree(text: Column) -> Column:
    """``root``, ``sections`` and ``paragraphs`` (hashes in order), and short ``leaves``."""
    sentences = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda p: F.transform(_leaves(p), F.md5))
    return _upper(sentences)


def _upper(sentences: Column) -> Column:
    kind = "struct<sentences:array<array<string>>,paragraphs:array<string>>"
    # One-element arrays name an intermediate result inside an expression.
    low = F.transform(F.array(sentences), lambda s: F.struct(s.alias("sentences"), F.transform(s, lambda p: F.md5(F.array_join(p, " "))).alias("paragraphs")).cast(kind))

    def build(node):
        sections = F.transform(F.split(F.array_join(node["paragraphs"], " "), "(?<=0) ", -1), F.md5)
        leaves = F.transform(F.flatten(node["sentences"]), lambda h: F.substring(h, 1, 8))
        return F.struct(sections.alias("sections"), node["paragraphs"].alias("paragraphs"), leaves.alias("leaves"))

    upper = F.transform(low, build)
    return F.transform(upper, lambda n: F.struct(F.sha2(F.array_join(n["sections"], " "), 256).alias("root"), n["sections"].alias("sections"), n["paragraphs"].alias("paragraphs"), n["leaves"].alias("leaves")))[0]


def fingerprint(node: Column) -> Column:
    """The root, a colon and the short leaf hashes in order."""
    return F.concat(node["root"], F.lit(":"), F.array_join(node["leaves"], ""))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal roots, else the share of distinct leaves in common (Dice)."""
    shared, sizes = F.size(F.array_intersect(a["leaves"], b["leaves"])), F.size(F.array_distinct(a["leaves"])) + F.size(F.array_distinct(b["leaves"]))
    return F.when(a["root"] == b["root"], 1.0).otherwise(2.0 * shared / sizes)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions (from 0) of paragraphs of ``b`` that ``a`` lacks; none where the roots agree."""
    missing = lambda p, i: F.when(~F.array_contains(a["paragraphs"], p), i)
    found = F.filter(F.transform(b["paragraphs"], missing), lambda i: i.isNotNull())
    return F.when(a["root"] == b["root"], F.array().cast("array<int>")).otherwise(found)


def next_documents(docs: DataFrame) -> DataFrame:
    """The order of the documents as a ring: each row's key, length and successor.

    Rows are ordered by ``doc_id`` (null first), then by a hash of the text; the
    last is followed by the first. The ids are cut into ranges, so no task sees
    more than its range, and one small row per range joins the ends.
    """
    keys = docs.select("doc_id", text_code().alias("code"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars")).distinct()
    ranges = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    keys = written(keys.repartitionByRange(int(ranges), "doc_id", "code").withColumn("range", F.spark_partition_id()), "merkle")
    key = F.struct("doc_id", "code")
    firsts = keys.groupBy("range").agg(F.min(key).alias("first"))
    # One row per range: a single task may order them.
    ring = Window.orderBy("range")
    after = F.coalesce(F.lead("first").over(ring), F.first("first").over(ring.rowsBetween(Window.unboundedPreceding, 0)))
    ends = firsts.select("range", after.alias("first"))
    inner = Window.partitionBy("range").orderBy("doc_id", "code")
    linked = keys.withColumn("next", F.lead(key).over(inner)).join(F.broadcast(ends), "range")
    return linked.select("doc_id", "code", "n_chars", F.coalesce("next", "first").alias("next"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and compare with its successor.

    The edited text is the document with its second half replaced by as many
    first characters of the next document. Returns ``doc_id``, ``n_chars``,
    ``edited``, the trees ``own``, ``edited_tree``, and ``near_edited``,
    ``near_next``. A null text counts as empty; rows that repeat id and text give
    the same result each.
    """
    text = F.coalesce("text", F.lit(""))
    # Both joins and the grouping use this key, so each text is dealt once; its null ids are equal.
    keyed = docs.select(F.struct("doc_id", text_code().alias("code")).alias("key"), text.alias("text"))
    order = written(next_documents(docs), "merkle")
    wanted = order.select(F.col("next").alias("key"), F.struct("doc_id", "code").alias("for"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"))
    given = keyed.join(wanted, "key")
    # Repeated rows would hand over the same half more than once.
    heads = given.select("for", F.substring("text", F.lit(1), F.col("half")).alias("head"), tree(F.col("text")).alias("tree"), "half")
    heads = heads.groupBy("for").agg(F.first(F.struct("head", "half", F.struct("tree.root", "tree.leaves").alias("tree"))).alias("h"))
    joined = keyed.join(heads.select(F.col("for").alias("key"), "h.*"), "key")
    n = F.length("text")
    out = joined.select("key.doc_id", "text", n.cast("long").alias("n_chars"), F.concat(F.substring("text", F.lit(1), n - F.col("half")), "head").alias("edited"), F.col("tree").alias("next_tree"))
    out = out.withColumns({"own": tree(F.col("text")), "edited_tree": tree(F.col("edited"))})
    return out.select("doc_id", "n_chars", "edited", "own", "edited_tree", likeness(F.col("own"), F.col("edited_tree")).alias("near_edited"), likeness(F.col("own"), F.col("next_tree")).alias("near_next"))
