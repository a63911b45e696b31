"""Sorting, dense row numbering and top-k.

Row numbering never funnels rows through one task: the frame is range
partitioned and sorted, each row gets Spark's partition-local id, the sorted
frame is checkpointed so those ids are fixed, and a per-partition count (one
row per partition) turns them into consecutive positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from courtside.session import cut_lineage

_LOCAL_BITS = 33


def _order(by: Sequence[str | Column], ascending: bool | Sequence[bool] = True) -> list[Column]:
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    out = []
    for c, asc in zip(by, flags):
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.asc_nulls_last() if asc else c.desc_nulls_last())
    return out


def sort_rows(df: DataFrame, by: Sequence[str | Column], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Multi-key sort, nulls last.  Use at sinks only."""
    return df.orderBy(*_order(by, ascending))


def number_rows(df: DataFrame, by: Sequence[str | Column], name: str = "position",
                ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Add ``name`` = 1..n in the order of ``by`` (nulls last).

    Rows equal in every sort key are numbered in an arbitrary order.  The
    work is distributed: a range-partitioned sort, a reliable checkpoint, and
    a join with one offset per partition.
    """
    order = _order(by, ascending)
    tagged = df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id())
    tagged = cut_lineage(tagged)
    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, ordered in a single small window.
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    out = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
                 .withColumn(name, F.col("_offset") + local + F.lit(1))
                 .drop("_row_tag", "_part", "_offset"))
    return out


def running_total(df: DataFrame, by: Sequence[str | Column], weight: str, name: str = "total") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the row and all rows before it in the order of ``by`` (nulls last).

    Like :func:`number_rows`, but a row counts ``weight`` times, so counted
    groups get the positions of their rows without being expanded first.  The
    rows are shuffled once, by the sort; each task adds up its own as they pass.
    """
    ordered = df.orderBy(*_order(by)).withColumn("_part", F.spark_partition_id())
    total = df.select(F.sum(weight).alias("_within")).schema[0]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = pa.scalar(0, to_arrow_type(total.dataType))
        for batch in batches:
            if batch.num_rows:
                sums = pc.cumulative_sum_checked(pc.fill_null(batch[weight].cast(before.type), 0), start=before)
                before = sums[-1]
                yield pa.RecordBatch.from_arrays([*batch.columns, sums], [*batch.schema.names, "_within"])

    tagged = cut_lineage(ordered.mapInArrow(add_up, T.StructType([*ordered.schema.fields, total])))
    parts = tagged.groupBy("_part").agg(F.sum(weight).alias("_n"))
    # One row per partition: a bounded table, ordered in a single small window.
    offsets = parts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_within"))
                  .drop("_part", "_offset", "_within"))


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` highest rows by ``by``, ties broken by ``tiebreak`` ascending."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]).limit(k)
