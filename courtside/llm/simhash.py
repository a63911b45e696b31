"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints at most ``distance`` bits apart agree fully in at least one of
more than ``distance`` blocks of bits.  So the distinct fingerprints are dealt
into buckets by the blocks that they may agree in, each bucket's BK-tree is
searched where its fingerprints are, and the links found become components.
Large buckets are cut into tiles (see ``tables.split_buckets``): the tree of
one part is searched with the fingerprints of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.bktree import Forest
from courtside.llm.components import connected_components, local_roots
from courtside.llm.tables import all_columns, read, split_buckets, whole_groups
from courtside.session import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_BYTE_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: a bit is 1 if over half the shingle hashes set it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8")
    # How often each byte value occurs in each of the 8 places, then how often each bit is set.
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    set_bits = (seen.reshape(8, 256) @ _BITS).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [fingerprint(x.as_py(), shingle_words) for x in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def block_keys(fingerprint: str, count: int, distance: int) -> Column:
    """Array of bucket keys such that fingerprints within ``distance`` bits share at least one.

    With b blocks, two such fingerprints agree in some b - distance of them.
    More blocks give more and longer keys; b grows with the number of
    fingerprints, so that unrelated ones seldom meet whatever the size.
    """
    blocks = next((b for b in range(distance + 1, 2 * distance + 4) if 2 ** (64 * (b - distance) / b) * 64 >= count),
                  2 * distance + 4)
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    keys = []
    for i, kept in enumerate(combinations(range(blocks), blocks - distance)):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in kept)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).alias("block"), F.col(fingerprint).bitwiseAND(F.lit(mask)).alias("value")))
    return F.array(*keys)


def near_links(nodes: DataFrame, distance: int = MAX_DISTANCE, tree_size: int = 1024) -> DataFrame:
    """Links ``a``, ``b`` that join all ``nodes`` (``node``, distinct ``fingerprint``) within ``distance`` bits.

    Each tile returns a spanning star of what it linked, at most one row per
    fingerprint, instead of every pair.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "tile"):
            prints, tile = rows["fingerprint"].to_numpy().view(np.uint64), rows["tile"].to_numpy()
            planted = np.flatnonzero(rows["own"] == rows["low"])
            asking = np.flatnonzero(rows["own"] == rows["high"])
            forest = Forest(prints[planted], tile[planted])
            links = [forest.within(prints[some], tile[some], distance) + (some,)
                     for some in np.array_split(asking, len(asking) // 2048 + 1)]
            a = np.concatenate([some[q] for q, _, some in links])
            b = np.concatenate([planted[p] for _, p, _ in links])
            root = local_roots(len(rows), a[a != b], b[a != b])
            linked = np.flatnonzero(root != np.arange(len(rows)))
            node = rows["node"].to_numpy()
            yield pd.DataFrame({"a": node[linked], "b": node[root[linked]]})

    keyed = nodes.select("node", "fingerprint", F.inline(block_keys("fingerprint", nodes.count(), distance)))
    tiles = split_buckets(keyed, ["block", "value"], "fingerprint", tree_size)
    tiles = tiles.select(F.xxhash64("block", "value", "low", "high").alias("tile"), "own", "low", "high", "node", "fingerprint")
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own included.  Texts without words (null, empty, blank) have
    fingerprint 0 and link like any other.  Repeated rows are returned as
    often as they occur.  Rows without a ``doc_id`` get the component of their
    fingerprint, null if no row with an id shares it, and link no others.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    nodes = cut_lineage(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = connected_components(near_links(nodes, distance))
    named = cut_lineage(nodes.join(found, "node", "left")
                        .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, that of its smallest ``doc_id``.

    Rows without a ``doc_id`` all stay.  If rows share a ``doc_id``, one of
    them stays.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, distance)
    rows = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    rows = cut_lineage(rows)
    columns = all_columns(docs)
    once = docs.join(rows.where("n = 1"), "doc_id", "left_semi").select(*columns)
    again = docs.join(rows.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*columns)
    return once.union(again).union(docs.where("doc_id is null"))


def near_duplicates_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal digits."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
