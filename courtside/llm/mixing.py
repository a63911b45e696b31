"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: its target share of the output over its
share of the input.  Each document draws its number of copies from a Poisson
distribution with that mean, by inverting it at a hash of the document's id, so
the draw is the same in every run and on every retry.  The copies are then
shuffled over all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import all_columns, read
from courtside.session import cut_lineage

TEMPERATURE = 0.7
SEED = 42


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = TEMPERATURE,
                     epochs: float = 1.0) -> DataFrame:
    """``source``, its size in characters, and the mean number of copies of its documents.

    ``weights`` are target shares by source (others get none); without them a
    source's share is its size to the power ``temperature``, which lifts small
    sources.  The output has ``epochs`` times the characters of the input.
    """
    size = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("double") + 1
    sizes = cut_lineage(docs.select(F.col("source").cast("string").alias("source"), size.alias("size"))
                        .groupBy("source").agg(F.sum("size").alias("size")))
    if weights is None:
        share = F.pow("size", F.lit(temperature))
    else:
        share = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1])))),
                                        F.coalesce("source", F.lit(""))), F.lit(0.0))
    totals = sizes.agg(F.sum("size"), F.sum(share)).first()
    scale = epochs * (totals[0] or 0.0) / (totals[1] or 1.0)
    return sizes.select("source", "size", (share * F.lit(scale) / F.col("size")).alias("rate"))


def _cumulative(rate: str):
    """Poisson probabilities of at most 0, 1, 2, ... copies, until what is left is below any hash."""
    last = F.ceil(F.col(rate) + 12 * F.sqrt(rate) + 20).cast("int")
    log_rate = F.log(F.greatest(F.col(rate), F.lit(1e-300)))
    first = F.exp(-F.col(rate))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct((-F.col(rate)).alias("log_p"), F.array(first).alias("below")),
        lambda s, k: F.struct((s["log_p"] + log_rate - F.log(k.cast("double"))).alias("log_p"), F.concat(
            s["below"], F.array(F.element_at(s["below"], -1) + F.exp(s["log_p"] + log_rate - F.log(k.cast("double"))))).alias("below")),
        lambda s: s["below"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = TEMPERATURE,
                epochs: float = 1.0, seed: int = SEED, copy: str | None = None) -> DataFrame:
    """``docs`` with each row repeated by its Poisson count, in a global random order.

    Columns stay as they are; ``copy`` names a column for the number of the
    copy, from 1.  Rows without a source are a source of their own (with
    ``weights``: the one named "").  Rows that share a ``doc_id`` get equal
    counts; rows without one draw by their text.  An empty table stays empty.
    """
    rates = cut_lineage(repetition_rates(docs, weights, temperature, epochs)
                        .select(F.col("source").alias("_source"), _cumulative("rate").alias("_below")))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    key = F.coalesce(F.col("row.doc_id").cast("string"), F.concat(F.lit("text "), text("row.text")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2 ** 53))
    # Rows travel as one struct, so that their columns can have any names.
    return (docs.select(F.struct(*all_columns(docs)).alias("row")).withColumn("draw", draw)
            .join(rates, F.col("row.source").cast("string").eqNullSafe(F.col("_source")))
            .withColumn("count", F.size(F.filter("_below", lambda below: below <= F.col("draw"))))
            .where("count > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("number"))
            .withColumn("order", F.xxhash64(F.lit(seed), F.lit("order"), key, "number"))
            .repartition("order").sortWithinPartitions("order")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != copy], *([F.col("number").alias(copy)] if copy else [])))


def mixture_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shuffled training mixture of all documents, small sources lifted, with the number of each copy."""
    return mix_sources(read(spark, data_dir, "documents"), copy="copy")
