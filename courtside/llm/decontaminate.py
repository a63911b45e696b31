"""Benchmark passages in training documents, found by winnowing.

Documents and benchmark items are hashed in k-grams of words, and only the
smallest hash of each sliding window is kept.  A shared span of ``span`` words
covers one whole window in both texts, so both keep the same hash: no such span
is missed, though most hashes are never joined.  Each shared hash is then
extended to the windows of the item around it and compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import free_name, read
from courtside.session import cut_lineage

SPAN_WORDS = 10
GRAM_WORDS = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The low bits of a kept hash hold its place in the text: as many as the longest array needs.
_PLACE = (1 << 31) - 1


def words(text: str) -> Column:
    """Words of a text: ASCII letters in lower case, digits and all characters beyond ASCII."""
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Both give the same for ASCII texts, but translating looks up every single character.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def _over_runs(rows: DataFrame, name: str, length: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace every element of the array ``name`` by what ``join`` makes of the ``length`` elements from there on.

    Runs double in length with each pass, and the last two may overlap.  Values of
    runs that reach beyond the end have no meaning.
    """
    done = 1
    while done < length:
        step = min(done, length - done)
        rows = rows.withColumn(name, F.zip_with(name, F.slice(name, step + 1, F.size(name)), lambda a, b: join(a, b)))
        done += step
    return rows


def _grams(rows: DataFrame, words: str, gram: int) -> DataFrame:
    """Add ``grams``: the hash of every k-gram of ``words``, with its place (from 0) in the low bits."""
    hashed = _over_runs(rows.withColumn("grams", F.transform(words, lambda w: F.xxhash64(w))), "grams", gram, F.xxhash64)
    placed = F.transform("grams", lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))
    return hashed.withColumn("grams", F.slice(placed, 1, F.greatest(F.size(words) - gram + 1, F.lit(0))))


def _identity(part: Column) -> Column:
    """128 bits that stand for a window's words."""
    return F.struct(F.xxhash64(part).alias("a"), F.xxhash64(F.lit("window"), part).alias("b"))


def benchmark_windows(benchmark: DataFrame, span: int) -> DataFrame:
    """Every distinct ``window`` of the items, with its ``length``, ``id`` and ``items``.

    An item shorter than ``span`` words is one window.
    """
    length = F.least(F.size("words"), F.lit(span))
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", "words", length.alias("length"),
                    F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
            .select("item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .groupBy("window", "length").agg(F.collect_set("item_id").alias("items"))
            .withColumn("id", _identity(F.col("window"))))


def window_hashes(windows: DataFrame, gram: int) -> DataFrame:
    """``length``, ``id`` and ``items`` of every window, and the ``hash`` at ``offset`` to look for."""
    least = F.array_min("grams").bitwiseAND(F.lit(~_PLACE))
    grams = _grams(windows, "window", gram).withColumn("least", least)
    return (grams.select("length", "id", "items", "least", F.explode("grams").alias("kept"))
            .where(F.col("kept").bitwiseAND(F.lit(~_PLACE)) == F.col("least"))
            .select("length", "id", "items", F.col("kept").bitwiseAND(F.lit(_PLACE)).cast("int").alias("offset"), F.col("least").alias("hash")))


def kept_hashes(docs: DataFrame, span: int, gram: int) -> DataFrame:
    """``doc_id``, ``position`` (from 1) and ``hash`` of the k-grams that winnowing keeps."""
    grams = _grams(docs.select("doc_id", words("text").alias("words")), "words", gram)
    least = _over_runs(grams.select("doc_id", "grams"), "grams", span - gram + 1, F.least)
    windows = F.slice("grams", 1, F.greatest(F.size("grams") - (span - gram), F.lit(0)))
    return (least.select("doc_id", F.explode(F.array_distinct(windows)).alias("kept"))
            .select("doc_id", (F.col("kept").bitwiseAND(F.lit(_PLACE)) + 1).cast("int").alias("position"),
                    F.col("kept").bitwiseAND(F.lit(~_PLACE)).alias("hash")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` and ``items`` of every row of ``docs``.

    ``hits`` lists the positions (from 1) of the words inside an occurrence of
    ``span`` consecutive words of an item, or of a whole shorter item;
    ``items`` lists the items (as strings) that such windows belong to.  Null
    and empty texts have no words and no hits.  Repeated rows are returned as
    often as they occur; rows without a ``doc_id`` are judged like others.  An
    empty benchmark gives no hits.
    """
    docs = docs.select("doc_id", "text")
    windows = cut_lineage(benchmark_windows(benchmark, span))
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most `span` numbers
    found = None
    for length in lengths or [span]:
        k = min(gram, length)
        wanted = cut_lineage(window_hashes(windows.where(F.col("length") == length), k))
        some = kept_hashes(docs, length, k).join(wanted, "hash")
        found = some if found is None else found.unionByName(some)
    start = F.col("position") - F.col("offset")
    candidates = cut_lineage(found.where(start > 0).groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.collect_set(F.struct(start.alias("start"), "length", "id", "items")).alias("_candidates")))
    same = F.filter("_candidates", lambda c: _identity(F.slice("_words", c["start"], c["length"])) == c["id"])
    hit = F.coalesce(same, F.array().cast(candidates.schema["_candidates"].dataType))
    return (docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
            .select("doc_id", "_candidates", words("text").alias("_words"))
            .select("doc_id", F.size("_words").alias("n_words"), hit.alias("_hit"))
            .select("doc_id", "n_words",
                    F.array_distinct(F.flatten(F.transform("_hit", lambda c: F.sequence(
                        c["start"], c["start"] + c["length"] - 1)))).alias("hits"),
                    F.array_distinct(F.flatten(F.transform("_hit", lambda c: c["items"]))).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``; rows without a ``doc_id``, or that share one, go by their own text."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = benchmark_hits(docs.select(key.alias("doc_id"), "text"), benchmark, span, gram)
    name = free_name(docs, "hit")
    hit = cut_lineage(found.where(F.size("hits") > 0).select(F.col("doc_id").alias(name)).distinct())
    return docs.join(hit, key.eqNullSafe(F.col(name)), "left_anti")


def contamination_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items that these come from."""
    found = benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
