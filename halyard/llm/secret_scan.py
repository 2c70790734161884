"""Secrets in texts: credential patterns, and strings that look random.

Patterns find assignments to names such as ``password``, access keys and long
hexadecimal strings.  Other long strings are put to three tests of
randomness within the encoding that their characters suggest: whether all
characters are equally frequent (chi-squared), whether values above and below
the middle alternate as often as by chance (runs), and whether neighbours are
unrelated (serial correlation).

Truly random strings have evenly spread p-values, ordinary ones have small
ones.  For strings of one encoding and similar length the spread of the upper
half of the p-values tells how many are random, and so how many ordinary strings
any cut would let through; the cut keeps their share below a set limit.  Where
strings are too few to tell, those with p-values from ``LEVEL`` on count as random,
so that a secret is found however few others are like it.

Everything is Spark SQL: texts never leave the JVM."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.llm.tables import read_table, unused_name

# Each kind of secret: its pattern, the group whose length counts, the least length, and
# strings without which a lower-cased text has no match.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
               ("password", "passwd", "secret", "token", "apikey", "api_key")),
    "access": ("AKIA[A-Z0-9]+", 0, 18, ("akia",)),
    "hex": ("[0-9a-f]+", 0, 16, ()),
}
RANDOM = "random"
NAMES = [*KINDS, RANDOM]
# Strings that may be random: whole runs of characters, then what stands between equals
# signs, then between slashes, as a key can follow a name or a path.
CANDIDATES = ("[A-Za-z0-9+/_=-]{20,}", "[A-Za-z0-9+/_-]{20,}", "[A-Za-z0-9+_-]{20,}")
JOINED = "[/=][A-Za-z0-9+_-]{20,}|[A-Za-z0-9+_-]{20,}[/=]|=[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {  # by encoding, narrowest first
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower alphanumeric": "abcdefghijklmnopqrstuvwxyz0123456789",
    "upper alphanumeric": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "alphanumeric": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
}
# Candidates with one of these in them overlap a match of its pattern, as all its characters
# can stand in a candidate.  Matches of assignments can begin before a candidate.
WITHIN = "AKIA[A-Z0-9]{14,}|[0-9a-f]{16,}"
TAKEN = "\x01"
CHUNK = 128
BINS = 50
LEVEL = 0.02  # loses one random string in fifty
FALSE_SHARE = 0.05
MASK = "[SECRET]"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(gaps: Column, found: Column, kept: Column, kind: int) -> Column:
    """Spans of the matches ``found`` that are ``kept``: the text between matches and the
    matches themselves add up to each match's place.

    Sums go over chunks and then within each, as growing one list by thousands of
    matches would copy it as often."""
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(found, F.length).alias("size"), kept.alias("kept"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["kept"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def within(chunk: Column, at: Column) -> Column:
        return F.aggregate(chunk, F.struct(at.alias("at"), none.alias("spans")), add, lambda s: s["spans"])

    def starts(chunks: Column) -> Column:
        length = lambda chunk: F.aggregate(chunk, F.lit(0), lambda n, p: n + p["gap"] + F.coalesce(p["size"], F.lit(0)))
        return F.aggregate(F.transform(chunks, length), F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))

    chunks = _bound(parts, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / CHUNK).cast("int")),
                                                 lambda i: F.slice(p, i * CHUNK + 1, F.lit(CHUNK))))
    return _bound(chunks, lambda c: F.flatten(F.zip_with(c, F.slice(starts(c), F.lit(1), F.size(c)), within)))


def _places(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of the non-overlapping matches of ``pattern``, leftmost first, whose
    ``group`` has at least ``least`` characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return _spans(F.split(text, pattern, -1), found, F.transform(counted, lambda c: F.length(c) >= least), kind)


def _taken(gaps: Column, found: Column, kept: Column) -> Column:
    """The text again, with TAKEN for each character of the matches that are ``kept``."""
    shown = F.zip_with(found, kept, lambda f, k: F.when(k, F.repeat(F.lit(TAKEN), F.length(f))).otherwise(f))
    return F.array_join(F.zip_with(gaps, shown, lambda g, f: F.concat(g, F.coalesce(f, F.lit("")))), "")


def pattern_spans(text: Column) -> Column:
    """Spans (``start``, ``kind``, ``end``; code points, end exclusive) of all
    pattern matches, in that order.  ``kind`` numbers NAMES."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    lower, spans = F.lower(text), []
    for kind, (pattern, group, least, needed) in enumerate(KINDS.values()):
        if needed:
            likely = F.lit(False)
            for word in needed:
                likely = likely | F.contains(lower, F.lit(word))
        else:
            # Matches are whole runs, so that a run of the least length shows whether there are any.
            pattern = pattern.removesuffix("+") + f"{{{least},}}"
            likely = text.rlike(pattern)
        spans.append(F.when(likely, _places(text, pattern, group, least, kind)).otherwise(none))
    return F.array_sort(F.concat(*spans))


def _normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation, within 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def tested(string: Column) -> Column:
    """``encoding``, ``length`` and ``p`` of a string: the chance that a random
    string of that encoding looks as little random, over all three tests."""
    letters = F.filter(F.split(string, "", -1), lambda c: c != "")
    encoding = F.lit("base64")
    for name, alphabet in reversed(list(ALPHABETS.items())[:-1]):
        encoding = F.when(F.translate(string, alphabet, "") == "", F.lit(name)).otherwise(encoding)
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), encoding)
    values = F.transform(letters, lambda c: F.instr(alphabet, c) - 1)
    return _tests(F.struct(encoding.alias("encoding"), F.length(alphabet).cast("double").alias("k"), values.alias("v")))


def _tests(given: Column) -> Column:
    def measured(x: Column) -> Column:
        v, k = x["v"], x["k"]
        n = F.size(v).cast("double")
        squares = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda s, a: s + F.pow(F.size(F.filter(v, lambda b: b == a)), F.lit(2.0)))
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b"))
        middle = (k - 1) / 2
        turns = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        together = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        serial = together / ((k * k - 1) / 12 * F.sqrt(n - 1))
        far = F.pow(F.greatest(uneven, F.lit(0.0)), F.lit(2.0)) + runs * runs + serial * serial  # chi-squared, 3 degrees
        p = 2 * _normal_tail(F.sqrt(far)) + F.sqrt(2 * far / 3.141592653589793) * F.exp(-far / 2)
        return F.struct(x["encoding"].alias("encoding"), F.size(v).alias("length"), F.least(p, F.lit(1.0)).alias("p"))

    return F.transform(F.array(given), measured)[0]


def _group(result: Column) -> Column:
    """Encoding and length, by powers of two."""
    return F.concat_ws(" ", result["encoding"], F.floor(F.log2(result["length"])).cast("string"))


def _cut(counts: list[int], false_share: float) -> float:
    """The least p-value from which on at most ``false_share`` of a group's strings
    are ordinary, by its ``counts`` in equal bins of p-values.

    The estimate may err by two standard errors.  From ``LEVEL`` on, a cut is only
    refused if it lets through too many ordinary strings even so; a lower one must
    be good enough even so."""
    half = sum(counts[BINS // 2:])
    for place in range(BINS // 2):
        cut, above = place / BINS, sum(counts[place:])
        ordinary, error = above - 2 * half * (1 - cut), 2 * math.sqrt(above * (1 - 2 * cut))
        if ordinary + (error if cut < LEVEL else -error) <= false_share * above:
            return cut
    return 0.5


def random_cuts(texts: DataFrame, text_col: str = "text", false_share: float = FALSE_SHARE) -> dict[str, float]:
    """From which p-value on strings count as random, by encoding and length,
    learned from all candidate strings of the corpus.  Each string counts once,
    so that copied documents and shared passages have no more say than others."""
    text = F.col(text_col)
    whole, *parts = (F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for pattern in CANDIDATES)
    strings = F.when(text.rlike(JOINED), F.concat(whole, *parts)).otherwise(whole)
    found = texts.where(text.rlike(CANDIDATES[0])).select(F.explode(strings).alias("string")).distinct()
    result = found.select(tested(F.col("string")).alias("r"))
    bins = result.groupBy(_group(F.col("r")).alias("group"), F.least(F.floor(F.col("r.p") * BINS), F.lit(BINS - 1)).alias("bin")).count()
    counts: dict[str, list[int]] = defaultdict(lambda: [0] * BINS)
    for r in bins.collect():
        counts[r["group"]][r["bin"]] = r["count"]
    return {group: _cut(own, false_share) for group, own in counts.items()}


def with_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets", cuts: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with an array of the secrets in the whole text: structs of
    ``start``, ``kind`` and ``end``, as ``pattern_spans`` has them.  Strings that
    only look random are added where no pattern match overlaps them: whole ones first,
    then their parts between equals signs and slashes.

    Strings of a group that ``cuts`` lacks are random from ``LEVEL`` on.  Null and
    empty texts have no secrets.  The column gets another name, with
    underscores appended, if ``docs`` has one of that name."""
    cuts = random_cuts(docs, text_col) if cuts is None else cuts
    text, name = F.coalesce(F.col(text_col), F.lit("")), unused_name(docs, name)
    cut = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]).cast("map<string,double>")

    def random(string: Column) -> Column:
        return _bound(tested(string), lambda r: r["p"] >= F.coalesce(F.try_element_at(cut, _group(r)), F.lit(LEVEL)))

    def matched(source: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
        strings = F.regexp_extract_all(source, F.lit(pattern), F.lit(0))
        return F.struct(F.split(source, pattern, -1).alias("gaps"), strings.alias("found"), F.transform(strings, keep).alias("kept"))

    def taken(source: Column) -> Column:
        assign, group, least, words = KINDS["assign"]
        long_enough = lambda s: F.length(F.regexp_extract(s, assign, group)) >= least
        marked = _bound(matched(source, assign, long_enough), lambda m: _taken(m["gaps"], m["found"], m["kept"]))
        return F.when(source.rlike("(?i)" + "|".join(words)) & source.rlike(CANDIDATES[0]), marked).otherwise(source)

    def extended(state: Column, pattern: str, likely: str) -> Column:
        characters = pattern[:pattern.index("]")].removeprefix("[")
        alone = f"(?<![{TAKEN}{characters}]){pattern}+(?!{TAKEN})"
        more = lambda m: F.when(F.exists(m["kept"], lambda k: k), F.struct(
            F.array_sort(F.concat(state["spans"], _spans(m["gaps"], m["found"], m["kept"], len(KINDS)))).alias("spans"),
            _taken(m["gaps"], m["found"], m["kept"]).alias("left"))).otherwise(state)
        return F.when(text.rlike(likely), _bound(matched(state["left"], alone, lambda s: ~s.rlike(WITHIN) & random(s)), more)).otherwise(state)

    # What assignments and random strings take is marked in a copy of the text (``left``), so that
    # a candidate needn't be compared with all spans found before.
    free = F.when(F.contains(text, F.lit(TAKEN)), F.translate(text, TAKEN, " ")).otherwise(text)
    # Each step reads the column of the one before once: more would multiply the plan.
    out = docs.withColumn(name, F.struct(pattern_spans(text).alias("spans"), _bound(free, taken).alias("left")))
    for pattern, likely in zip(CANDIDATES, (CANDIDATES[0], JOINED, JOINED)):
        out = out.withColumn(name, _bound(F.col(name), lambda s: extended(s, pattern, likely)))
    return out.withColumn(name, F.col(name)["spans"])


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each secret, or run of overlapping ones, replaced by a mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["parts"], F.array(before, F.lit(MASK)))).otherwise(state["parts"]).alias("parts"))

    whole = F.aggregate(spans, start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text) - s["at"])))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many of each kind, and where."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] < len(KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
