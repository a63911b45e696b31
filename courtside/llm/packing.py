"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Groups (rows of equal text) go, largest first, into the shard with the least
room that still holds them.  Which group goes where is decided on a histogram
of group sizes: groups of one size class fill a shard in one step, so the
packing work is bounded by the number of classes, not by the number of groups.
Spark then numbers the groups in the same order and looks up their shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import all_columns, free_name, read
from courtside.operators.ordering import number_rows
from courtside.session import cut_lineage

SHARDS = 40
ROW_BYTES = 16

#: Leading bits of a group's size that name its class: at most 2 ** 9 classes for each power of two.
_CLASS_BITS = 10


@dataclass
class _Bin:
    room: float
    shard: int
    height: int = 1
    left: _Bin | None = None
    right: _Bin | None = None


def _height(node: _Bin | None) -> int:
    return node.height if node else 0


def _lifted(node: _Bin, side: str, other: str) -> _Bin:
    """Rotate: the child on ``side`` takes the place of ``node``."""
    top = getattr(node, side)
    setattr(node, side, getattr(top, other))
    setattr(top, other, node)
    for x in (node, top):
        x.height = 1 + max(_height(x.left), _height(x.right))
    return top


def _balanced(node: _Bin) -> _Bin:
    node.height = 1 + max(_height(node.left), _height(node.right))
    for side, other in (("left", "right"), ("right", "left")):
        child = getattr(node, side)
        if _height(child) > _height(getattr(node, other)) + 1:
            if _height(getattr(child, other)) > _height(getattr(child, side)):
                setattr(node, side, _lifted(child, other, side))
            return _lifted(node, side, other)
    return node


def _insert(node: _Bin | None, room: float, shard: int) -> _Bin:
    if node is None:
        return _Bin(room, shard)
    if (room, shard) < (node.room, node.shard):
        node.left = _insert(node.left, room, shard)
    else:
        node.right = _insert(node.right, room, shard)
    return _balanced(node)


def _remove(node: _Bin, room: float, shard: int) -> _Bin | None:
    if (room, shard) == (node.room, node.shard):
        if not node.left or not node.right:
            return node.left or node.right
        least = node.right
        while least.left:
            least = least.left
        node.room, node.shard = least.room, least.shard
        node.right = _remove(node.right, least.room, least.shard)
    elif (room, shard) < (node.room, node.shard):
        node.left = _remove(node.left, room, shard)
    else:
        node.right = _remove(node.right, room, shard)
    return _balanced(node)


def _tightest(node: _Bin | None, size: float) -> _Bin | None:
    found = None
    while node:
        node, found = (node.left, node) if node.room >= size else (node.right, found)
    return found


def best_fit(classes: list[tuple[float, int]], capacity: float) -> list[list[tuple[int, int]]]:
    """Pack ``(size, count)`` classes, given in descending size, into shards of ``capacity``.

    Returns, for each class, ``(groups, shard)`` in the order in which its
    groups are placed.  A group beyond the capacity gets a shard of its own.
    """
    tree, shards, placed = None, 0, []
    for size, count in classes:
        runs = []
        while count:
            spot = _tightest(tree, size)
            if spot:
                room, shard = spot.room, spot.shard
                tree = _remove(tree, room, shard)
            else:
                room, shard = max(capacity, size), shards
                shards += 1
            taken = min(count, max(1, int(room // size)))
            tree = _insert(tree, room - taken * size, shard)
            runs.append((taken, shard))
            count -= taken
        placed.append(runs)
    return placed


def smallest_capacity(classes: list[tuple[float, int]], shards: int, precision: float = 1e-5) -> float:
    """Least capacity, within ``precision``, at which the classes fit into ``shards`` shards.

    It may be below the mean size of a shard: a group beyond the capacity has a
    shard alone, and the others are spread over the shards that remain.
    """
    used = lambda capacity: 1 + max((s for runs in best_fit(classes, capacity) for _, s in runs), default=-1)
    low = min((size for size, _ in classes), default=0.0)  # here every group is alone
    high = max(2 * sum(size * n for size, n in classes) / shards, max((size for size, _ in classes), default=0.0))
    while used(high) > shards:
        high *= 2
    while high - low > precision * high:
        middle = (low + high) / 2
        low, high = (low, middle) if used(middle) <= shards else (middle, high)
    return high


def pack_shards(docs: DataFrame, shards: int | None = SHARDS, capacity: float | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16.  With ``capacity``, shards of
    that many bytes are filled, as few as best fit finds; without it, the
    capacity is the least at which ``shards`` shards suffice, which makes their
    sizes near equal.  Rows of equal text (null texts count as empty) share a
    shard; a group larger than the capacity has one alone.  ``slot`` numbers the rows
    of a shard from 0 by ``doc_id``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit("group"), text).alias("key_b")))
    total = F.sum("size")
    spare_bits = F.greatest(F.floor(F.log2(total.cast("double"))).cast("int") - (_CLASS_BITS - 1), F.lit(0))
    scale = F.pow(F.lit(2.0), spare_bits)
    groups = cut_lineage(rows.groupBy("key_a", "key_b").agg(total.alias("bytes"), (F.floor(total / scale) * scale).cast("long").alias("class")))
    found = groups.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"), F.max("bytes").alias("most")).collect()
    found = sorted(found, key=lambda r: -r["class"])  # a few thousand rows at any number of documents
    # A given capacity must hold whichever groups of a class a shard gets; even sizes need the mean.
    classes = [(r["most"] if capacity else r["bytes"] / r["n"], r["n"]) for r in found]
    placed = best_fit(classes, capacity or smallest_capacity(classes, shards))

    runs, position = [], 0
    for row, parts in zip(found, placed):
        ends = []
        for taken, shard in parts:
            position += taken
            ends.append((position, shard))
        runs.append((row["class"], ends))
    spark = docs.sparkSession
    table = spark.createDataFrame(runs, "class long, runs array<struct<last:long,shard:int>>")
    numbered = number_rows(groups.withColumn("_class", -F.col("class")), ["_class", "key_a", "key_b"], "_position")
    where = F.get(F.filter("runs", lambda r: r["last"] >= F.col("_position")), F.lit(0))["shard"]
    dealt = cut_lineage(numbered.join(table, "class").select("key_a", "key_b", where.alias("shard")))

    placed_rows = number_rows(rows.join(dealt, ["key_a", "key_b"]), ["shard", "doc_id", "key_a"], "_position")
    sizes = placed_rows.groupBy("shard").agg(F.min("_position").alias("_first"))  # one row per shard
    return (placed_rows.join(F.broadcast(sizes), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_position") - F.col("_first")).alias("slot")))


def write_shards(docs: DataFrame, packed: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``docs`` (distinct ids) to one folder per shard, cut into files by slot.

    The folders are named ``shard=0`` and so on, with underscores after
    ``shard`` if ``docs`` has a column of that name.
    """
    folder = free_name(docs, "shard")
    rows = docs.select("doc_id", F.struct(*all_columns(docs)).alias("row")).join(packed.select("doc_id", "shard", "slot"), "doc_id")
    (rows.withColumn("file", F.floor(F.col("slot") / rows_per_file))
     .repartition("shard", "file").sortWithinPartitions("shard", "slot")
     .select("row.*", F.col("shard").alias(folder)).write.partitionBy(folder).parquet(path))


def shards_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    packed = pack_shards(read(spark, data_dir, "documents"))
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
