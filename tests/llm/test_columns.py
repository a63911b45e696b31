"""Documents with extra columns of any name, in any place, pass through the operators unchanged."""

from collections import Counter

from pyspark.sql import functions as F

from courtside.llm import decontaminate, mixing, packing, quality, simhash
from courtside.session import new_work_dir

NAMES = ["a.b", "_count", "count", "score", "_score", "shard", "_shard", "slot", "row", "order", "_hit", "hit", "_source", "number", "file"]


def _documents(spark):
    words = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(12)]
    texts = [*words, words[0], words[0], None, "", "x" * 200_000]
    rows = [(*[f"{n}{i}" for n in NAMES], t, i, "web" if i % 3 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in NAMES) + ", text string, doc_id long, source string"), words


def test_extra_columns(spark):
    docs, words = _documents(spark)
    given = {r["doc_id"]: tuple(r) for r in docs.collect()}

    def same(found, ids):
        assert found.columns == docs.columns
        rows = [tuple(r) for r in found.collect()]
        assert set(rows) == {given[i] for i in ids}
        return Counter(r[-2] for r in rows)

    one_of_each = set(given) - {12, 13, 15}  # copies of row 0, and of the two texts without words one stays
    assert set(same(simhash.keep_one_of_each(docs), one_of_each).values()) == {1}
    bench = spark.createDataFrame([(1, words[3])], "item_id long, text string")
    same(decontaminate.drop_contaminated(docs, bench), set(given) - {3})
    same(quality.drop_low_quality(docs, spark.createDataFrame([], "doc_id long, quality int"), threshold=0.4), set(given))
    mixed = mixing.mix_sources(docs, epochs=40.0, copy="number")
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert {tuple(r) for r in mixed.drop("number").distinct().collect()} == {tuple(r) for r in docs.drop("number").collect()}
    copies = mixed.groupBy("doc_id").agg(F.count(F.lit(1)), F.max("number"), F.countDistinct("number")).collect()
    assert all(n == most == kinds for _, n, most, kinds in copies)

    path = f"{new_work_dir(spark, 'test-shards')}/shards"
    packing.write_shards(docs, packing.pack_shards(docs, shards=3), path)
    stored = spark.read.parquet(path)
    assert stored.columns == [*docs.columns, "shard_"]
    assert {tuple(r) for r in stored.drop("shard_").collect()} == set(given.values())
