"""Secrets in texts: known patterns plus high-entropy strings.

Patterns find assignments, access keys and long hexadecimal strings.  Beside
them, every candidate string of a character class is read with a sliding
window; the Shannon entropy of the window is kept up to date from the counts of
the one character that enters and the one that leaves.  Everything is a column
expression on one row, so a scan needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read


@dataclass(frozen=True)
class Pattern:
    """A regular expression; ``value_length`` is the least length of its group 2, if it has one."""
    kind: str
    regex: str
    value_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Candidates are runs that match ``regex``; windows of ``bits`` entropy or more are secrets."""
    kind: str
    regex: str
    window: int
    bits: float


PATTERNS = (
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)

# A candidate needs a digit and a letter (for base64 one of either case): ordinary long words and numbers lack them.
# In keys of one case a digit also stands next to a letter, unlike in most hyphenated titles ("top-10-places").  Runs that
# mix cases are left to base64, and those of hexadecimal characters alone to hex.
CLASSES = (
    CharacterClass("entropy_hex", r"(?<![0-9A-Fa-f])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}", 20, 3.0),
    CharacterClass("entropy_base64", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])"
                                     r"(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}", 20, 3.7),
    CharacterClass("entropy_lower", r"(?<![A-Za-z0-9-])(?=[a-f0-9]*[g-z-])(?=[a-z0-9-]*?(?:[a-z][0-9]|[0-9][a-z]))"
                                    r"[a-z0-9-]{20,}+(?![A-Z])", 20, 3.5),
    CharacterClass("entropy_upper", r"(?<![A-Za-z0-9-])(?=[A-F0-9]*[G-Z-])(?=[A-Z0-9-]*?(?:[A-Z][0-9]|[0-9][A-Z]))"
                                    r"[A-Z0-9-]{20,}+(?![a-z])", 20, 3.5),
    CharacterClass("entropy_uuid", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9])", 36, 3.0),
)

# Strings that look random but are public or placeholders.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefghij|0123456789",
    r"^sha(256|384|512)-",
)


# Matches whose places are summed up together; longer lists would be copied at every step.
_BLOCK = 512


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, although lambdas inside ``use`` refer to it again and again."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, regex: str) -> Column:
    """``start`` (code points from 0) and ``match`` of the leftmost non-overlapping matches."""
    spans = "array<struct<start:int,match:string>>"
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    pairs = F.filter(F.arrays_zip(found.alias("match"), F.split(text, regex, -1).alias("gap")), lambda x: x["match"].isNotNull())

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        return F.struct((start + F.length(x["match"])).alias("at"),
                        F.concat(state["out"], F.array(F.struct(start.alias("start"), x["match"].alias("match")))).alias("out"))

    def place_block(state: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(state["at"].alias("at"), F.array().cast(spans).alias("out")), place)
        return _once(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(state["out"], F.array(p["out"])).alias("out")))

    blocks = _once(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(_BLOCK)), lambda i: F.slice(p, i, _BLOCK)))
    placed = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("out")), place_block,
                         lambda s: F.flatten(s["out"]))
    return F.when(text.rlike(regex), placed).otherwise(F.array().cast(spans))


def _pattern_spans(text: Column, order: int, pattern: Pattern) -> Column:
    found = _matches(text, pattern.regex)
    if pattern.value_length:
        found = F.filter(found, lambda x: F.length(F.regexp_extract(x["match"], pattern.regex, 2)) >= pattern.value_length)
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(order).alias("rank"), (x["start"] + F.length(x["match"])).alias("end"),
        F.lit(pattern.kind).alias("kind")))


def high_entropy_ranges(candidate: Column, window: int, bits: float) -> Column:
    """``start`` and ``end`` of the merged windows of ``candidate`` with at least ``bits`` of entropy.

    The entropy of a window of w characters is log2(w) - s / w, where s is the
    sum of n * log2(n) over the counts n of its characters.  The counts are
    carried along: a step changes those of the entering and the leaving
    character, and s by their terms.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n > 1 else 0.0) for n in range(window + 2)])
    most = F.lit(window * (math.log2(window) - bits) + 1e-9)
    ranges = "array<struct<start:int,end:int>>"

    def scan(letters: Column, places: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(places, i), F.coalesce(F.get(places, i - window), F.lit(-1))
            n_in, n_out = F.get(state["counts"], enters), F.coalesce(F.get(state["counts"], leaves), F.lit(0))
            change = F.get(terms, n_in + 1) - F.get(terms, n_in) + F.get(terms, F.greatest(n_out - 1, F.lit(0))) - F.get(terms, n_out)
            total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(change)
            counts = F.transform(state["counts"], lambda n, at: n + (at == enters).cast("int") - (at == leaves).cast("int"))
            start, hit = i - (window - 1), (i >= window - 1) & (total <= most)
            joins = hit & (start <= state["end"])
            return F.struct(
                counts.alias("counts"), total.alias("sum"),
                F.when(hit & ~joins, start).otherwise(state["start"]).alias("start"),
                F.when(hit, i + 1).otherwise(state["end"]).alias("end"),
                F.when(hit & ~joins & (state["end"] > 0),
                       F.concat(state["done"], F.array(F.struct(state["start"].alias("start"), state["end"].alias("end")))))
                .otherwise(state["done"]).alias("done"))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(places) - 1),
            F.struct(F.transform(letters, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(-1).alias("start"),
                     F.lit(-1).alias("end"), F.array().cast(ranges).alias("done")),
            step,
            lambda s: F.when(s["end"] > 0, F.concat(s["done"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))))
            .otherwise(s["done"]))

    place = lambda letters: lambda c: (F.array_position(letters, c) - 1).cast("int")
    return _once(F.split(candidate, ""), lambda chars: _once(F.array_distinct(chars), lambda letters: _once(
        F.transform(chars, place(letters)), lambda places: scan(letters, places))))


def _entropy_spans(text: Column, order: int, group: CharacterClass, allowed: Sequence[str]) -> Column:
    found = _matches(text, group.regex)
    if allowed:
        found = F.filter(found, lambda x: ~x["match"].rlike("|".join(f"(?:{r})" for r in allowed)))
    return F.flatten(F.transform(found, lambda x: F.transform(
        high_entropy_ranges(x["match"], group.window, group.bits),
        lambda r: F.struct((x["start"] + r["start"]).alias("start"), F.lit(order).alias("rank"),
                           (x["start"] + r["end"]).alias("end"), F.lit(group.kind).alias("kind")))))


def find_secrets(docs: DataFrame, patterns: Sequence[Pattern] = PATTERNS, classes: Sequence[CharacterClass] = CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, in text order.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and
    ``rank``, the place of its kind among ``patterns`` and then ``classes``.
    ``allowed`` suppresses high-entropy candidates only; what a pattern found
    stays.  Null and empty texts have no spans, repeated rows are returned as
    often as they occur, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    parts = [_pattern_spans(F.col("text"), i, p) for i, p in enumerate(patterns)]
    parts += [_entropy_spans(F.col("text"), len(patterns) + i, c, allowed) for i, c in enumerate(classes)]
    return rows.select("doc_id", F.array_sort(F.concat(*parts)).alias("spans"))


def secrets_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: matches per pattern, a digest of the pattern spans, and all spans as ``kind:start:end``."""
    found = find_secrets(read(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_pattern = F.filter("spans", lambda x: x["rank"] < len(PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(p.kind) for p in PATTERNS), F.sha2(joined(of_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
