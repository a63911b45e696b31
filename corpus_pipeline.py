"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored before the next stage reads it.  All stages but the last return the
columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import decontaminate, mixing, quality, simhash, tokens
from courtside.llm.tables import read
from courtside.session import cut_lineage


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, read(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight, and shuffle."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids and return each document's place, length and checksum in the files."""
    return tokens.encode_and_digest(docs, tokens.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
