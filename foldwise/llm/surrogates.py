"""Replace personal data by keyed surrogates of the same type and form.

Entities are e-mail addresses, card, phone and social-security numbers, IP
addresses, and the names of people: after a form of address, and wherever parts of
such a name stand capitalised elsewhere in the same document. Each distinct entity
gets one surrogate for the whole corpus, drawn from a keyed hash, so mentions of
the same person or number stay linked. Surrogates are checked against each other
and against all real entities and drawn again until none collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.common import written

# Forms of address by gender; the capitalised words behind one are a name.
MALE = "Mr|Herrn|Herr|Monsieur|Señor|Sr|Г-н|Господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|Госпожа"
TITLE = rf"(?:{FEMALE}|{MALE})\.? "

# Kinds in the order in which they are tried at a place of the text.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "card": r"(?<![\w-])(?:\d{4}[ -]){3}\d{4}(?![\w-])|(?<![\w-])[3-6]\d{12,18}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)|(?<![\w-])\d{3}[.-]\d{3}[.-]\d{4}(?!\w)",
    "person": rf"(?<!\w){TITLE}\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+){{0,2}}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What may follow a name within its word.
SUFFIX = r"(?:'[sS])?['-]*$"

# Sixteen syllables for each script, one per hexadecimal digit, and endings of given names.
SYLLABLES = {
    "latin": "ba be da do ka li lo ma mi na ra re sa so ta vi".split(),
    "cyrillic": "ба бе да до ка ли ло ма ми на ра ре са со та ви".split(),
}
ENDINGS = {"latin": ("na", "n"), "cyrillic": ("на", "н")}


def _bare(part: Column) -> Column:
    """A part of a name without a genitive or closing mark."""
    return F.regexp_replace(part, SUFFIX, "")


def _pattern(text: Column) -> Column:
    """ANY, and the names that the text gives after a form of address, also without one."""
    titled = F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0))
    parts = F.flatten(F.transform(titled, lambda m: F.transform(F.split(F.regexp_replace(m, "^" + TITLE, ""), " "), _bare)))
    parts = F.array_distinct(F.filter(parts, lambda p: F.length(p) > 1))
    # Longer names come before those they start with.
    ordered = F.transform(F.sort_array(F.transform(parts, lambda p: F.struct(F.lower(p).alias("low"), p.alias("part"))), asc=False), lambda s: s["part"])

    def build(names):
        word = F.concat(F.lit(rf"(?=\p{{Lu}})(?!{PATTERNS['email']})(?iu:"), names, F.lit(r")(?![\p{L}\p{M}])"))
        return F.when(names == "", ANY).otherwise(F.concat(F.lit(ANY + r"|(?<!\p{L})"), word, F.lit("(?: "), word, F.lit("){0,2}")))

    return F.when(text.rlike(PATTERNS["person"]), F.transform(F.array(F.array_join(ordered, "|")), build)[0]).otherwise(ANY)


def _kind(match: Column) -> Column:
    """The kind of a match; only people's names hold no digit and no @."""
    out = F.when(F.contains(match, F.lit("@")), "email").when(~match.rlike("[0-9]"), "person").when(match.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
    return out.when(match.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn").when(match.rlike(r"^\d{4}[ -]|^\d{13}"), "card").otherwise("phone")


def entities(match: Column) -> Column:
    """What a match names, in a form that is equal for equal entities: array of strings.

    A person gives one entity per part of the name, so "Mrs Ann Lee" and "Mrs
    Lee" share the surname. The prefix tells kind, script and, for given names,
    gender. A name without a form of address gives none: it repeats parts of others.
    """
    kind = _kind(match)
    name = F.split(F.regexp_replace(match, "^" + TITLE, ""), " ")
    script = F.when(match.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(match.rlike(rf"^(?:{FEMALE})\b"), "f").otherwise("m")
    parts = F.transform(name, lambda p, i: F.concat(F.when(i == F.size(name) - 1, F.concat(F.lit("surname:"), script)).otherwise(F.concat(F.lit("given-"), gender, F.lit(":"), script)), F.lit(":"), F.lower(_bare(p))))
    digits = F.concat(kind, F.lit("::"), F.regexp_replace(match, r"\D", ""))
    parts = F.when(match.rlike("^" + TITLE), parts).otherwise(F.array().cast("array<string>"))
    return F.when(kind == "person", parts).when(kind.isin("email", "ip"), F.array(F.concat(kind, F.lit("::"), F.lower(match)))).otherwise(F.array(digits))


def _with_check_digit(digits: Column) -> Column:
    """The digits with the last one set so that the Luhn sum is right."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    double = lambda c, i: F.when(i % 2 == 1, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") * 2 / 10).cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(body), ""), double), F.lit(0), lambda a, b: a + b)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def draw(entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity at the given attempt: digits, an address or a name part."""
    kind, value = F.split_part(entity, F.lit(":"), F.lit(1)), F.regexp_replace(entity, "^[^:]*:[^:]*:", "")
    noise = F.sha2(F.concat_ws("|", F.lit(key), attempt, entity), 256)
    digits, letters = F.translate(noise, "abcdef", "012345"), F.translate(noise, "0123456789", "ghijklmnop")
    number = F.substring(digits, F.lit(1), F.length(value))
    card = _with_check_digit(F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(2), F.length(value) - 1)))
    # A country code in front of the ten digits of a national number stays.
    code = F.greatest(F.length(value) - 10, F.lit(0))
    phone = F.concat(F.substring(value, F.lit(1), code), F.lit("5"), F.substring(digits, F.lit(1), F.length(value) - code - 1))
    octet = lambda i: (F.conv(F.substring(noise, 4 * i + 1, 4), 16, 10).cast("int") % 254 + 1).cast("string")
    local = F.split_part(value, F.lit("@"), F.lit(1))
    swap = lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, i % 40 + 1, F.lit(1))).when(c.rlike("[a-z]"), F.substring(letters, i % 40 + 1, F.lit(1))).otherwise(c)
    domain = F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.split_part(value, F.lit("@"), F.lit(2))), 256), 1, 8), "0123456789", "ghijklmnop")
    email = F.concat(F.array_join(F.transform(F.split(local, ""), swap), ""), F.when(attempt > 3, F.substring(letters, 50, 6)).otherwise(""), F.lit("@"), domain, F.lit(".example.com"))
    names = []
    for script, syllables in SYLLABLES.items():
        table = F.array(*map(F.lit, syllables))
        # Later attempts are longer, so distinct names never run out.
        picked = F.split(F.substring(noise, F.lit(1), attempt + 2), "")
        name = F.array_join(F.transform(picked, lambda h: F.element_at(table, F.conv(h, 16, 10).cast("int") + 1)), "")
        end = F.when(kind == "given-f", ENDINGS[script][0]).when(kind == "given-m", ENDINGS[script][1]).otherwise("")
        names.append(F.when(F.split_part(entity, F.lit(":"), F.lit(2)) == script, F.concat(name, end)))
    out = F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", *map(octet, range(4)))).when(kind == "card", card)
    return out.when(kind == "phone", phone).when(kind == "ssn", number).otherwise(F.coalesce(*names))


def surrogate_table(found: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate for every distinct ``entity``; none equals a real entity."""
    state = found.select("entity").distinct().withColumn("attempt", F.lit(0))
    while True:
        drawn = state.withColumn("surrogate", draw(F.col("entity"), F.col("attempt"), key))
        drawn = written(drawn.withColumn("as_entity", F.concat(F.regexp_extract("entity", "^[^:]*:[^:]*:", 0), "surrogate")), "surrogates")
        # Of those that drew the same, the one that has held it longest keeps it.
        same = Window.partitionBy("as_entity").orderBy("attempt", "entity")
        real = drawn.select(F.col("entity").alias("as_entity"), F.lit(1).alias("real"))
        judged = drawn.withColumn("place", F.row_number().over(same)).join(real, "as_entity", "left")
        judged = judged.withColumn("again", (F.col("place") > 1) | F.col("real").isNotNull())
        state = written(judged.select("entity", "attempt", "surrogate", "again"), "surrogates")
        if state.where("again").isEmpty():
            return state.select("entity", "surrogate")
        state = state.select("entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _poured(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced one by one, all other characters kept."""
    kind = "struct<out:string,n:int>"
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("n")).cast(kind)
    is_digit = lambda c: c.rlike("[0-9]")
    step = lambda s, c: F.struct(F.concat(s["out"], F.when(is_digit(c), F.substring(digits, s["n"], F.lit(1))).otherwise(c)).alias("out"), (s["n"] + is_digit(c).cast("int")).alias("n")).cast(kind)
    return F.aggregate(F.split(match, ""), start, step, lambda s: s["out"])


def _named(part: Column, last: Column, known: Column) -> Column:
    """The surrogate of a part of a name; the last part is a surname if it is known as one."""
    found = F.array_sort(F.filter(F.map_keys(known), lambda k: F.upper(k).endswith(F.upper(F.concat(F.lit(":"), _bare(part))))))
    # "surname" sorts behind "given".
    entity = F.when(last, F.try_element_at(found, F.lit(-1))).otherwise(F.try_element_at(found, F.lit(1)))
    return F.coalesce(F.element_at(known, entity), _bare(part))


def _replacement(match: Column, known: Column) -> Column:
    """The text that stands in for a match: surrogate values in the match's own form."""
    kind, wanted = _kind(match), entities(match)
    first = F.element_at(known, F.get(wanted, F.lit(0)))
    title = F.regexp_extract(match, "^" + TITLE, 0)
    name = F.regexp_replace(match, "^" + TITLE, "")
    loud, words = name == F.upper(name), F.split(name, " ")
    new = lambda p, i: F.when(title == "", _named(p, i == F.size(words) - 1, known)).otherwise(F.element_at(known, F.get(wanted, i)))
    part = F.transform(words, lambda p, i: F.concat(F.initcap(new(p, i)), F.regexp_extract(p, SUFFIX, 0)))
    person = F.concat(title, F.when(loud, F.upper(F.array_join(part, " "))).otherwise(F.array_join(part, " ")))
    return F.when(kind == "person", person).when(kind.isin("email", "ip"), first).otherwise(_poured(match, first))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, plus ``n_replaced``.

    All rows and columns stay; texts without personal data, null and empty ones
    are returned as they are. The same ``key`` gives the same surrogates for the
    same corpus; without it they can't be traced back.
    """
    columns = [c for c in docs.columns if c not in ("text", "n_replaced")]
    rest = F.struct(*columns).alias("rest")
    holds = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    searched = docs.where(holds).select(rest, "text", _pattern(F.col("text")).alias("pattern"))
    matches = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    found = written(searched.select("rest", F.split("text", F.col("pattern"), -1).alias("between"), matches.alias("matches")), "surrogates")
    # Row numbers of a written table don't change when a task is repeated.
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "surrogates")
    named = found.select("row", F.explode(F.array_distinct(F.flatten(F.transform("matches", entities)))).alias("entity"))
    table = surrogate_table(named, key)
    known = named.join(table, "entity").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("known"))
    # A text whose matches name nobody has no surrogates and stays as it is.
    joined = found.join(known, "row", "left")
    new = F.transform("matches", lambda m: F.when(F.col("known").isNull(), m).otherwise(_replacement(m, F.col("known"))))
    text = F.array_join(F.flatten(F.zip_with("between", new, lambda b, m: F.array(b, F.coalesce(m, F.lit(""))))), "")
    changed = joined.select("rest.*", text.alias("text"), F.when(F.col("known").isNull(), 0).otherwise(F.size("matches")).cast("long").alias("n_replaced"))
    return docs.where(~holds).select(*columns, "text", F.lit(0).cast("long").alias("n_replaced")).unionByName(changed)
