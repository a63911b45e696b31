"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

A batch of inserted, deleted or recounted documents becomes signed entries: the
old count of a document with a minus, the new one with a plus.  Totals are sums
of entries, so nothing is ever recounted.  A batch is named, and each attempt
at it writes under an id of its own; its commit mark names the attempt that
counts.  So a batch counts once however often it runs, and nothing that a stopped
attempt left behind ever does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read
from courtside.llm.tokens import encoder, tokenizer_path
from courtside.session import cut_lineage, new_work_dir

KEYS = ("source", "lang", "version")

_ENTRIES = "doc_id long, source string, lang string, version string, documents long, tokens long, attempt string"
_ROLLUP = "source string, lang string, version string, documents long, tokens long, attempt string"
_COMMITS = "attempt string, entries long, batch string"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``version`` and ``tokens`` of every row; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            sizes = [len(encode(x.as_py())) // 4 for x in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")))
    return rows.mapInArrow(count, "doc_id long, source string, lang string, tokens long").withColumn("version", F.lit(version))


class TokenTotals:
    """Token totals in the folder ``path``, changed by named batches.

    One writer at a time.  Attempts are partitions of two tables, signed entries
    per document and their sums per key; a third has the marks of finished batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        for name, schema in (("entries", _ENTRIES), ("rollup", _ROLLUP), ("commits", _COMMITS)):
            key = schema.split()[-2]
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(key).parquet(f"{self.path}/{name}")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _committed(self, name: str, schema: str) -> DataFrame:
        return self._table(name, schema).join(self._table("commits", _COMMITS).select("attempt"), "attempt", "left_semi")

    def _add(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("append").partitionBy(rows.columns[-1]).parquet(f"{self.path}/{name}")

    def apply(self, batch: str, present: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Commit one batch; returns False if a batch of this name was committed before.

        ``present`` (as from ``count_tokens``) holds inserted or recounted
        documents, ``deleted`` the ``doc_id`` of removed ones, for all tokenizer
        versions; a document in both is removed.  A recount replaces what was
        counted for the document under the same version.  Repeated ids in
        ``present`` count once, with their largest row; rows without an id are
        left out, as they could never be recounted.
        """
        if self._table("commits", _COMMITS).where(F.col("batch") == batch).limit(1).count():
            return False
        columns = ["doc_id", *KEYS, "documents", "tokens"]
        new = removed = None
        if present is not None:
            packed = F.max(F.struct("tokens", "source", "lang")).alias("row")
            new = present.where("doc_id is not null").groupBy("doc_id", "version").agg(packed).select(
                "doc_id", "row.source", "row.lang", "version", F.lit(1).cast("long").alias("documents"), "row.tokens")
            if deleted is not None:
                new = new.join(deleted.select("doc_id"), "doc_id", "left_anti")
            new = cut_lineage(new)
        touched = [rows.select(F.col("doc_id").cast("long").alias("doc_id")) for rows in (new, deleted) if rows is not None]
        touched = touched[0].union(touched[-1]) if touched else self.spark.createDataFrame([], "doc_id long")
        held = (self._committed("entries", _ENTRIES).join(touched, "doc_id", "left_semi").groupBy("doc_id", *KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))
        old = []
        if new is not None:
            old.append(held.join(new.select("doc_id", "version"), ["doc_id", "version"], "left_semi").select(*columns))
        if deleted is not None:
            old.append(held.join(deleted.select("doc_id"), "doc_id", "left_semi").select(*columns))
        for rows in old:
            rows = rows.withColumn("documents", -F.col("documents")).withColumn("tokens", -F.col("tokens"))
            removed = rows if removed is None else removed.union(rows)
        entries = removed if new is None else new.union(removed)
        if entries is None:
            entries = self.spark.createDataFrame([], _ENTRIES).drop("attempt")
        attempt = uuid.uuid4().hex
        entries = cut_lineage(entries.withColumn("attempt", F.lit(attempt)))
        self._add(entries, "entries")
        self._add(entries.groupBy(*KEYS, "attempt").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                  .select(*KEYS, "documents", "tokens", "attempt"), "rollup")
        self._add(entries.agg(F.lit(attempt).alias("attempt"), F.count(F.lit(1)).alias("entries")).withColumn("batch", F.lit(batch)), "commits")
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``version``, ``documents`` and ``tokens`` now, without keys that have no documents left."""
        return (self._committed("rollup", _ROLLUP).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))


def token_totals_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer version, loaded as one batch."""
    totals = TokenTotals(spark, f"{new_work_dir(spark, 'token-totals')}/store")
    totals.apply("load", count_tokens(read(spark, data_dir, "documents"), tokenizer_path(), "byte_bpe_50k"))
    return totals.totals()
