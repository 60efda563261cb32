"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation gives two signature values, the smallest and the largest hash,
so half as many permutations fill a signature. Bands of the signature bring
likely duplicates into common buckets. Documents with equal sets are one class
from the start. Within buckets, classes are compared with the best connected one,
the lead; what that joins needs no further comparison. Classes of a bucket that are
still apart can only be linked if they share enough of their differences from the
lead, so only those that do are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import Words, map_arrow, mix, runs_of, text_blocks, text_code, written
from foldwise.llm.graph import components

SHINGLE = 5
PERCENT = 80
# 40 bands of 3 permutations, two values each: two sets with 80 % in common share
# no bucket in about 5 of a million cases.
BANDS = 40
PERMUTATIONS = 3
FACTORS = mix(np.arange(1, BANDS * PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
# 64-bit words of the bitmap that bounds how much two sets differ.
PARITY_WORDS = 8


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = Words(texts, lower=True)
    start, code = runs_of(words.code, words.first, size)
    bounds = np.searchsorted(start, words.first)
    out = []
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        first, last = words.first[row : row + 2]
        if a == b and last > first:
            whole = np.array([0, last - first])
            out.append(runs_of(words.code[first:last], whole, int(last - first))[1])
        else:
            own = np.sort(code[a:b])
            out.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return out


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the min-max signature."""
    low = np.full(len(FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(FACTORS), dtype=np.uint64)
    for i in range(0, len(shingles), 2048):
        hashes = np.multiply.outer(FACTORS, shingles[i : i + 2048])
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    both = mix(low) * np.uint64(3) + mix(high)
    total = np.zeros(BANDS, dtype=np.uint64)
    for column in both.reshape(BANDS, PERMUTATIONS).T:
        total = mix(total * np.uint64(5) + column)
    return mix(total + np.arange(BANDS, dtype=np.uint64))


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of the set: each shingle flips one bit.

    Shingles that two sets share cancel out, so the bitmaps of two sets differ in
    at most as many bits as the sets differ in shingles.
    """
    places = (shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    odd = (np.bincount(places, minlength=64 * PARITY_WORDS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``code``, ``n_shingles``, ``class`` (names the shingle set) and ``bands``."""

    def run(batches):
        for block in text_blocks(batches):
            sets = shingle_sets(block.column("text"), size)
            names = [int(mix(s).sum(dtype=np.uint64) ^ np.uint64(len(s))) for s in sets]
            found = [bands(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("code"), pa.array([len(s) for s in sets], pa.int64()), pa.array(np.array(names, dtype=np.uint64).view(np.int64)), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "code", "n_shingles", "class", "bands"],
            )

    return map_arrow(docs.select("doc_id", text_code().alias("code"), "text"), run, "doc_id long, code long, n_shingles long, class long, bands array<long>")


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``class`` and ``shingles`` (binary) for classes named by one of their documents."""
    keyed = docs.select(F.col("doc_id").alias("own_id"), text_code().alias("own_code"), "text")
    texts = keyed.join(wanted, keyed["own_id"].eqNullSafe(wanted["doc_id"]) & (keyed["own_code"] == wanted["code"])).select("class", "text")

    def run(batches):
        for block in text_blocks(batches):
            sets = [s.tobytes() for s in shingle_sets(block.column("text"), size)]
            yield pa.RecordBatch.from_arrays([block.column("class"), pa.array(sets, pa.binary())], names=["class", "shingles"])

    return map_arrow(texts, run, "class long, shingles binary").dropDuplicates(["class"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``a``, ``b`` whose shared shingles are at least ``percent`` of their union."""
    left, right = (sets.withColumnsRenamed({"class": c, "shingles": f"set_{c}"}) for c in "ab")

    def run(batches):
        for batch in batches:
            rows = zip(batch.column("set_a"), batch.column("set_b"))
            keep = []
            for a, b in rows:
                both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b)]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_arrow(pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b"), run, "a long, b long")


def differences(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For each ``lead`` and ``class``: the shingles that only one of them has.

    ``apart`` tells whether the two are not linked. Take a class x apart from the
    lead and any class y linked with x. Then x and y share more than
    (|dy| + c * (|lead| - |y|)) / 2 of their differences dx and dy from the lead,
    where c = (100 - percent) / (100 + percent). So among any ``needed`` shingles
    of dy, at least one is in dx. ``n`` and ``parity`` describe the class's own set.
    """
    left, right = (sets.withColumnsRenamed({"class": c, "shingles": f"set_{c}"}) for c in ("class", "lead"))
    up, down = 100 + percent, 100 - percent

    def run(batches):
        for batch in batches:
            differ, needed, apart, size, bits = [], [], [], [], []
            for own, lead in zip(batch.column("set_class"), batch.column("set_lead")):
                own, lead = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (own, lead))
                one = np.setxor1d(own, lead, assume_unique=True)
                differ.append(one.view(np.int64))
                needed.append(len(one) - (up * len(one) + down * (len(lead) - len(own))) // (2 * up))
                apart.append(up * len(one) > down * (len(own) + len(lead)))
                size.append(len(own))
                bits.append(parity(own))
            columns = [batch.column("lead"), batch.column("class"), pa.array(apart, pa.bool_()), pa.array(needed, pa.int64()), pa.array(differ, pa.list_(pa.int64())), pa.array(size, pa.int64()), pa.array(bits, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["lead", "class", "apart", "needed", "differ", "n", "parity"])

    both = pairs.join(left, "class").join(right, "lead").select("lead", "class", "set_class", "set_lead")
    return map_arrow(both, run, "lead long, class long, apart boolean, needed long, differ array<long>, n long, parity array<long>")


def sharing_differences(known: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs ``x``, ``y`` of a class and its lead, or of classes with one lead, that could be linked.

    The rarest differences of y are looked up. Those that no class of another ``root`` has
    find nothing, so classes that are connected already are never paired. Nor are
    classes whose bitmaps alone show that they differ in too many shingles.
    """
    each = known.select("lead", "class", "root", F.explode("differ").alias("shingle"))
    common = each.groupBy("lead", "shingle").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    common = written(common.where("low != high").select("lead", "shingle", "n"), "near_dup")
    shared = each.join(common, ["lead", "shingle"]).groupBy("lead", "class").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    shared = written(known.withColumn("alone", F.size("differ")).drop("differ").join(shared, ["lead", "class"]), "near_dup")
    looked_up = F.greatest(F.col("needed") - F.col("alone") + F.size("shared"), F.lit(0)).cast("int")
    of = lambda side: [F.col(c).alias(f"{c}_{side}") for c in ("root", "n", "parity")]
    y = shared.select("lead", F.col("class").alias("y"), *of("y"), F.explode(F.slice("shared", F.lit(1), looked_up)["shingle"]).alias("shingle"))
    x = shared.where("apart").select("lead", F.col("class").alias("x"), *of("x"), F.explode(F.col("shared")["shingle"]).alias("shingle"))
    linked = known.where("not apart").select(F.col("class").alias("x"), F.col("lead").alias("y"))
    differing = sum(F.bit_count(F.col("parity_x")[i].bitwiseXOR(F.col("parity_y")[i])) for i in range(PARITY_WORDS))
    near = (100 + percent) * differing <= (100 - percent) * (F.col("n_x") + F.col("n_y"))
    return x.join(y, ["lead", "shingle"]).where((F.col("root_x") != F.col("root_y")) & near).select("x", "y").distinct().union(linked)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links), ``kept`` (true for that document) and
    ``code`` (hash of the text).
    Words are compared with A-Z in lower case. A document without words links
    with nothing and is kept. Rows without an id take part but are kept only if
    their group has no id at all; rows that share id and text are one document.
    """
    rows = written(signatures(docs, shingle), "near_dup")
    with_words = rows.where("n_shingles > 0")
    classes = with_words.groupBy("class").agg(F.min("doc_id").alias("low_id"), F.first("bands").alias("bands"), F.min("n_shingles").alias("n"), F.min(F.struct("doc_id", "code")).alias("one"))
    classes = written(classes, "near_dup")
    dealt = classes.select("class", "n", F.explode("bands").alias("band"))
    shared = dealt.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = written(dealt.join(written(shared, "near_dup"), "band"), "near_dup")
    # The text that a group was copied from shares buckets with most of the copies, more
    # than they share with each other. So the best connected class leads each bucket.
    weights = written(members.groupBy("class").agg(F.sum("size").alias("weight")), "near_dup")
    members = written(members.join(weights, "class").drop("size"), "near_dup")
    leads = members.groupBy("band").agg(F.max(F.struct("weight", "class")).alias("lead"))
    members = written(members.join(written(leads, "near_dup"), "band").select("band", "class", "n", "lead"), "near_dup")
    wanted = members.select("class").distinct().join(classes, "class").select("class", "one.doc_id", "one.code")
    sets = written(full_sets(docs, wanted, shingle), "near_dup")
    sizes = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    spark = docs.sparkSession
    tested, roots = spark.createDataFrame([], "a long, b long"), spark.createDataFrame([], "node long, root long")

    # First every class with the best of its buckets' leads, then with all of them,
    # then the classes still in different components that share differences from a lead.
    best = written(members.groupBy(F.col("class").alias("a")).agg(F.max("lead").alias("lead")).select("a", F.col("lead.class").alias("b")), "near_dup")
    for step in ("one lead", "all leads", "all apart"):
        if step == "one lead":
            pairs = best.where("a != b")
        else:
            placed = members.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
            mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band")
            placed = written(placed.join(written(mixed, "near_dup"), "band", "left_semi"), "near_dup")
            own = placed.select(F.col("class").alias("x"), F.col("n").alias("n_x"), F.col("root").alias("root_x")).distinct()
            other = own.withColumnsRenamed({"x": "y", "n_x": "n_y", "root_x": "root_y"})
            pairs = placed.select(F.col("class").alias("x"), F.col("lead.class").alias("y")).where("x != y").distinct()
            if step == "all apart":
                # A lead's own best lead is nearer to the text that a group was copied from.
                led = placed.select("class", F.col("lead.class").alias("a")).distinct().join(best, "a")
                known = differences(led.select("class", F.col("b").alias("lead")).where("class != lead").distinct(), sets, percent)
                known = known.join(own.select(F.col("x").alias("class"), F.col("root_x").alias("root")), "class")
                pairs = written(sharing_differences(written(known, "near_dup"), percent), "near_dup")
            apart = pairs.join(own, "x").join(other, "y").where((F.col("root_x") != F.col("root_y")) & sizes(F.col("n_x"), F.col("n_y")))
            pairs = apart.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().join(tested, ["a", "b"], "left_anti")
        pairs = written(pairs, "near_dup")
        tested = tested.union(pairs)
        # Classes found connected so far hang under their roots; only new links are added.
        roots = components(written(confirmed(pairs, sets, percent), "near_dup").union(roots))
    placed = classes.join(roots.withColumnRenamed("node", "class"), "class", "left").select("class", "low_id", F.coalesce("root", "class").alias("root"))
    lowest = written(placed.groupBy("root").agg(F.min("low_id").alias("component_id")), "near_dup")
    named = written(placed.join(lowest, "root").select("class", "component_id"), "near_dup")
    out = rows.join(named, "class", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "code")
