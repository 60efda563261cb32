"""Find credentials in texts with a trigram inverted index.

From each rule's pattern follows a Boolean query: every text that matches holds
all trigrams of at least one alternative. The index lists, for each trigram that
some rule asks for, the documents that hold it. Intersecting those lists leaves
the candidates, and only they are searched with the pattern itself. A rule whose
pattern implies no trigram is searched in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import written


@dataclass(frozen=True)
class Rule:
    """A pattern, and how many characters its ``group`` needs for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams: a matching text, in lower case, holds all of one of them.

    Empty if some alternative implies no trigram, so the index can't help.
    """
    # An alternative is a tuple of literal fragments; the last one is still growing.
    def extend(items, states):
        for op, value in items:
            op = str(op)
            if op == "LITERAL":
                states = {(*s[:-1], s[-1] + chr(value).lower()) for s in states}
            elif op == "SUBPATTERN":
                states = extend(value[3], states)
            elif op == "BRANCH":
                states = set().union(*(extend(branch, states) for branch in value[1]))
            elif op == "IN" and len(value) <= 6 and all(str(o) == "LITERAL" for o, _ in value):
                states = set().union(*(extend([item], states) for item in value))
            elif op == "MAX_REPEAT" and value[:2] == (0, 1) and [str(o) for o, _ in value[2]] == ["LITERAL"]:
                states |= extend(value[2], states)
            else:
                if op == "MAX_REPEAT" and value[0] and [str(o) for o, _ in value[2]] == ["LITERAL"]:
                    states = extend(value[2], states)
                states = {(*s, "") for s in states}
        return states

    found = {frozenset(s[i : i + 3] for s in state for i in range(len(s) - 2)) for state in extend(re._parser.parse(pattern), {("",)})}
    return [] if frozenset() in found else sorted(found, key=sorted)


def trigram_index(docs: DataFrame, grams: list[str]) -> DataFrame:
    """Postings ``gram``, ``code``: which texts hold which of the trigrams, in any case."""
    low = F.lower("text")
    held = F.filter(F.array(*map(F.lit, grams)), lambda g: F.contains(low, g))
    return docs.select(F.xxhash64("text").alias("code"), F.explode(held).alias("gram")).distinct()


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """``code`` and ``kinds``: the rules whose trigram query each text satisfies."""
    terms = [(r.kind, i, g, len(grams)) for r in rules for i, grams in enumerate(trigram_query(r.pattern)) for g in grams]
    terms = index.sparkSession.createDataFrame(terms, "kind string, part int, gram string, size int")
    # The terms come from the rules alone, so they are few.
    met = index.join(F.broadcast(terms), "gram").groupBy("code", "kind", "part", "size").count().where(F.col("count") == F.col("size"))
    return met.groupBy("code").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule) -> Column:
    """Matches of the rule, from the left and without overlap: array of start and end."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"), values.alias("value"))
    kind = "struct<at:int,found:array<struct<start:int,end:int>>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found")).cast(kind)

    def step(state, part):
        begin = state["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        new = F.array(F.struct(begin.alias("start"), end.alias("end")))
        counts = F.coalesce(F.length(part["value"]), F.lit(0)) >= rule.length
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["found"], new)).otherwise(state["found"]).alias("found")).cast(kind)

    return F.aggregate(parts, start, step, lambda state: state["found"])


def _rows(found: Column, order: int, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind_ord"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, kind_ord, end, kind) in order of start.

    Positions count characters from 0, the end is exclusive, and ``kind_ord`` is
    the rule's place in ``rules``. All rows and columns stay; a null or empty
    text has no secrets. Matches of different rules may overlap.
    """
    columns = [c for c in docs.columns if c != "secrets"]
    grams = sorted({g for r in rules for part in trigram_query(r.pattern) for g in part})
    index = written(trigram_index(docs, grams), "trigram_index")
    known = written(candidates(index, rules), "trigram_index").withColumnsRenamed({"code": "__known", "kinds": "__kinds"})
    joined = docs.join(known, F.xxhash64(docs["text"]) == known["__known"], "left")
    text, found = F.col("text"), []
    for order, rule in enumerate(rules):
        asked = F.array_contains("__kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        found.append(F.when(asked & text.rlike(rule.pattern), _rows(spans(text, rule), order, rule.kind)))
    empty = F.array().cast("array<struct<start:int,kind_ord:int,end:int,kind:string>>")
    found = [F.coalesce(f, empty) for f in found]
    return joined.select(*columns, F.array_sort(F.concat(*found)).alias("secrets"))


def listed(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mask``; overlapping ones by a single mask."""
    kind = "struct<at:int,out:string>"
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast(kind)

    def step(state, s):
        before = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask))
        out = F.when(s["start"] >= state["at"], before).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out")).cast(kind)

    whole = F.aggregate(secrets, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
