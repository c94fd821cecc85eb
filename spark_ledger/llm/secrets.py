"""Finds secrets in texts: assigned passwords, access keys, hexadecimal keys and random strings.

Secrets of known form are found by patterns.  Others stand out because their
characters look drawn at random: the Shannon entropy of a sliding window over
each long unbroken string is compared with what the string's class of
characters can reach.  Everything is a Spark expression on the text column, so
texts never leave the JVM and no row is shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KnownForm:
    """Secrets that match ``pattern``, where its last group has ``least_length`` characters or more."""

    kind: str
    pattern: str
    group: int
    least_length: int


@dataclass(frozen=True)
class CharacterClass:
    """Strings of ``symbols`` that count as random where some ``window``
    characters in a row have an entropy of ``least_bits`` or more."""

    kind: str
    symbols: str
    window: int
    least_bits: float


KNOWN_FORMS = (
    KnownForm("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    KnownForm("access", "AKIA[A-Z0-9]+", 0, 20),
    KnownForm("hex", "[0-9a-f]{24,}", 0, 24),
)

#: English words run together reach about 3.8 bits in 24 characters, random base-64 text about 4.3;
#: repeated digits and words stay below 3 bits in 20 hexadecimal digits, random ones reach about 3.3.
CHARACTER_CLASSES = (
    CharacterClass("random_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0),
    CharacterClass("random_hex", string.digits + "abcdefABCDEF", 20, 3.0),
)

#: Strings that look random but are none: numbers, words joined by signs, UUIDs, alphabets, and embedded PNG and JPEG images.
ALLOWED = (
    "[0-9]+",
    "[+/_-]*[A-Za-z]+([+/_-]+[A-Za-z]+)*[+/_-]*",
    "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "(?i).*(0123456789abcdef|abcdefghijklmnopqrstuvwxyz).*",
    "iVBORw0KGgo.*",
    "/9j/.*",
)

#: Running sums restart after this many elements, so that a long array isn't copied once for each element.
_BLOCK = 256


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used there."""
    return F.transform(F.array(value), body)[0]


def _sums(sizes: Column) -> Column:
    """0, and the sum up to each element."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda sums, size: F.array_append(sums, F.element_at(sums, -1) + size))


def running_sums(sizes: Column) -> Column:
    """The sum of each element of an array of int and all before it."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / _BLOCK).cast("int")),
                         lambda block: _sums(F.slice(sizes, block * _BLOCK + 1, _BLOCK)))
    return _bind(blocks, lambda sums: F.flatten(F.zip_with(
        sums, F.slice(_sums(F.transform(sums, lambda s: F.element_at(s, -1))), F.lit(1), F.size(sums)),
        lambda inner, before: F.transform(F.slice(inner, F.lit(2), F.size(inner)), lambda s: s + before))))


def find_matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right, as an array of
    ``(start, end, found)`` counted in characters; empty without any."""
    def place(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        ends = running_sums(F.zip_with(gaps, matches, lambda gap, found: F.length(gap) + F.length(found)))
        return F.zip_with(ends, matches, lambda end, found: F.struct(
            (end - F.length(found)).alias("start"), end.alias("end"), found.alias("found")))

    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return _bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda matches: F.when(F.size(matches) > 0, place(matches)).otherwise(nothing))


def peak_entropy(text: Column, symbols: str, window: int) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` characters in a row.

    ``text`` holds only ``symbols``.  The window moves by one character at a
    time and keeps a count for each symbol.  Its entropy is ``log2(window)``
    less the sum of ``n * log2(n)`` over the counts, divided by ``window``, so
    a step changes the sum only by the symbol that leaves and the one that
    enters.  Shorter texts have an entropy of 0.
    """
    weight = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    growth = F.array(*[F.lit(weight[n + 1] - weight[n]) for n in range(window)])

    def count(counts: Column, symbol: Column, by: int) -> Column:
        return F.transform(counts, lambda n, at: F.when(at == symbol, n + by).otherwise(n))

    def step(codes: Column) -> Callable[[Column, Column], Column]:
        def leave(state: Column, at: Column) -> Column:
            gone = codes[at - window]
            return F.when(at < window, state).otherwise(F.struct(
                count(state["counts"], gone, -1).alias("counts"),
                (state["sum"] - growth[state["counts"][gone] - 1]).alias("sum"), state["least"].alias("least")))

        def enter(state: Column, at: Column) -> Column:
            return _bind(state["sum"] + growth[state["counts"][codes[at]]], lambda total: F.struct(
                count(state["counts"], codes[at], 1).alias("counts"), total.alias("sum"),
                F.when(at < window - 1, state["least"]).otherwise(F.least(state["least"], total)).alias("least")))

        return lambda state, at: _bind(leave(state, at), lambda rest: enter(rest, at))

    start = F.struct(F.array_repeat(F.lit(0), len(symbols)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(weight[window]).alias("least"))
    codes = F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.instr(F.lit(symbols), F.substring(text, at, F.lit(1))) - 1)
    peak = _bind(codes, lambda codes: F.aggregate(
        F.sequence(F.lit(0), F.size(codes) - 1), start, step(codes), lambda state: F.lit(math.log2(window)) - state["least"] / window))
    return F.when(F.length(text) >= window, peak).otherwise(F.lit(0.0))


def _spans(matches: Column, kind: str, rank: int) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def _known(text: Column, form: KnownForm) -> Column:
    secret = lambda m: F.regexp_extract(m["found"], form.pattern, form.group)
    return F.filter(find_matches(text, form.pattern), lambda m: F.length(secret(m)) >= form.least_length)


def _random(text: Column, kind: CharacterClass, allowed: Sequence[str]) -> Column:
    letters = "".join(f"\\{c}" if c in "-/+" else c for c in kind.symbols)
    harmless = "^(" + "|".join(f"({pattern})" for pattern in allowed) + ")$"
    return F.filter(find_matches(text, f"[{letters}]{{{kind.window},}}"), lambda m:
                    ~m["found"].rlike(harmless) & (peak_entropy(m["found"], kind.symbols, kind.window) >= kind.least_bits))


def find_secrets(docs: DataFrame, text_column: str = "text", secrets_column: str = "secrets",
                 forms: Sequence[KnownForm] = KNOWN_FORMS, classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Adds the secrets of each text as an array of ``(start, rank, end, kind)``,
    ordered by start and then by the order of ``forms`` and ``classes``.

    Places are counted in characters, the end excluded.  Matches of one kind
    never overlap, those of different kinds may.  A random string that one of
    the patterns ``allowed`` matches as a whole is no secret.  Null and empty
    texts have an empty array; repeated rows each get their own.  A column that
    has the name of ``secrets_column`` is replaced, no other is touched.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = [(_known(text, form), form.kind) for form in forms] + [(_random(text, kind, allowed), kind.kind) for kind in classes]
    spans = [_spans(matches, kind, rank) for rank, (matches, kind) in enumerate(found)]
    return docs.withColumn(secrets_column, F.array_sort(F.concat(*spans)))


def secrets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the table ``documents``: a count for each known form, a digest
    of their places, and all places as text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["rank"] < len(KNOWN_FORMS))
    return find_secrets(docs).select("doc_id", *[count(form.kind) for form in KNOWN_FORMS], F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
