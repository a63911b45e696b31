"""Mixing, sharding, token files and token totals on rows built here."""

import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import mixing, packing, token_counts, tokens


def _docs(spark, n=400):
    draw = np.random.default_rng(8)
    rows = [(i * 3 % n, " ".join(["word"] * int(draw.integers(1, 200))), "big" if i % 4 else f"small{i % 3}", i) for i in range(n)]
    return spark.createDataFrame(rows + [(n + 1, None, None, 0), (n + 2, "", "big", 0)], "doc_id long, text string, source string, copy long")


def test_mixture_follows_weights(spark):
    docs = _docs(spark, 3000)
    mixed = mixing.mix_sources(docs, weights={"big": 1, "small0": 1, "absent": 1}).select("doc_id", "source", F.length("text").alias("n")).collect()
    share = {s: sum(r["n"] for r in mixed if r["source"] == s) for s in {r["source"] for r in mixed}}
    assert set(share) == {"big", "small0"} and 0.8 < share["big"] / share["small0"] < 1.25
    assert mixed == mixing.mix_sources(docs, weights={"big": 1, "small0": 1, "absent": 1}).select("doc_id", "source", F.length("text").alias("n")).collect()
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_copies_are_poisson(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'x' as text", "'s' as source")
    counts = mixing.mix_sources(docs, epochs=1.5, copy="copy").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("m"))
    n = np.array([r["n"] for r in counts.where("n = m").collect()])
    n = np.concatenate([n, np.zeros(20_000 - len(n))])
    assert abs(n.mean() - 1.5) < 0.03 and abs(n.var() - 1.5) < 0.06 and abs((n == 0).mean() - np.exp(-1.5)) < 0.01


def _plain_best_fit(sizes, capacity):
    rooms, placed = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        if fits:
            i = min(fits)[1]
        else:
            i = len(rooms)
            rooms.append(max(capacity, size))
        rooms[i] -= size
        placed.append(i)
    return placed


def test_best_fit_decreasing():
    draw = np.random.default_rng(9)
    for _ in range(30):
        sizes = sorted(draw.integers(1, 60, 200).tolist(), reverse=True)
        classes = [(s, sizes.count(s)) for s in sorted(set(sizes), reverse=True)]
        got = [shard for runs in packing.best_fit(classes, 100) for taken, shard in runs for _ in range(taken)]
        fill = lambda placed: sorted(np.bincount(placed, sizes).tolist())
        assert fill(got) == fill(_plain_best_fit(sizes, 100))


def test_large_group_leaves_no_shard_empty(spark):
    copies = spark.range(5000).selectExpr("id as doc_id", "repeat('same ', 20) as text")
    others = spark.range(5000, 15_000).selectExpr("id as doc_id", "concat(repeat('word ', 19), id) as text")
    filled = packing.pack_shards(copies.union(others), shards=40).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()
    *rest, largest = sorted(r["bytes"] for r in filled)
    assert len(filled) == 40 and largest == 5000 * 116 and rest[-1] < 1.02 * rest[0]


def test_given_capacity_is_kept(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "concat(id + 1000, repeat('x', 4076 + int(id % 8))) as text")
    filled = packing.pack_shards(docs, shards=None, capacity=40_995).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()
    assert sum(r["bytes"] for r in filled) == 400 * 4099.5 and max(r["bytes"] for r in filled) <= 40_995


def test_shards_are_whole_and_even(spark):
    docs = _docs(spark)
    rows = packing.pack_shards(docs, shards=7).collect()
    assert len(rows) == 402
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    homes, bytes_of = {}, {}
    for r in rows:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        assert homes.setdefault(text, r["shard"]) == r["shard"]
        bytes_of[r["shard"]] = bytes_of.get(r["shard"], 0) + r["size"]
    assert len(bytes_of) == 7 and max(bytes_of.values()) < 1.05 * min(bytes_of.values())
    for shard in bytes_of:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert packing.pack_shards(docs.limit(0)).count() == 0
    path = f"{tempfile.mkdtemp()}/shards"
    packing.write_shards(docs, packing.pack_shards(docs, shards=None, capacity=20_000), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 402 and stored.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16).alias("n")).where("n > 20000").count() == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokens.tokenizer_path())
    texts = ["Hello there,  world\n new\tline ", None, "", " lead", "a \n  b", "<|endoftext|> don't", "one<|endoftext|>two <|endoftext|>", "naïve café 😀" * 50, "x" * 50_000, "word " * 9000, "Hello there,"]
    rows = [(i * 3 % 11, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, part long")
    path = f"{tempfile.mkdtemp()}/orc"
    tokens.write_tokens(docs, path, tokens.tokenizer_path())
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, tokens.END_ID] for i, t, _ in rows}
    assert expected[4] == [50256, *plain.encode(" don't").ids, tokens.END_ID]
    assert all(r["ids"] == expected[r["doc_id"]] for r in tokens.read_tokens(spark, path).collect())
    assert [r["ids"] for r in tokens.read_tokens(spark, path, [3]).collect()] == [expected[3]]
    at = 0
    for r in tokens.token_digest(spark, path).orderBy("start").collect():
        ids = expected[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert tokens.encode_and_digest(docs.limit(0), tokens.tokenizer_path()).count() == 0


def test_token_totals_after_every_kind_of_change(spark):
    store = token_counts.TokenTotals(spark, tempfile.mkdtemp())
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, version string, tokens long")
    totals = lambda: {tuple(r[:3]): tuple(r[3:]) for r in store.totals().collect()}
    assert totals() == {}
    first = frame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (2, "a", "en", "v1", 5), (3, None, "de", "v1", 7), (None, "a", "en", "v1", 9)])
    assert store.apply("load", first)
    assert totals() == {("a", "en", "v1"): (2, 15), (None, "de", "v1"): (1, 7)}
    assert not store.apply("load", first)
    assert store.apply("change", frame([(1, "b", "en", "v1", 12), (1, "a", "en", "v2", 8), (4, "a", "en", "v1", 1)]), spark.createDataFrame([(3,), (99,)], "doc_id long"))
    assert totals() == {("a", "en", "v1"): (2, 6), ("b", "en", "v1"): (1, 12), ("a", "en", "v2"): (1, 8)}
    # An attempt that stopped before its commit mark: what it wrote never counts, whatever happens before the retry.
    late, removed = frame([(8, "z", "en", "v1", 3)]), spark.createDataFrame([(8,)], "doc_id long")
    add = store._add
    store._add = lambda rows, name: add(rows, name) if name != "commits" else 1 / 0
    with pytest.raises(ZeroDivisionError):
        store.apply("late", late)
    store._add = add
    assert ("z", "en", "v1") not in totals()
    assert store.apply("between", late) and totals()[("z", "en", "v1")] == (1, 3)
    assert store.apply("late", late) and totals()[("z", "en", "v1")] == (1, 3)
    store._add = lambda rows, name: add(rows, name) if name != "commits" else 1 / 0
    with pytest.raises(ZeroDivisionError):
        store.apply("gone", deleted=removed)
    store._add = add
    assert store.apply("clean", deleted=removed) and store.apply("gone", deleted=removed)
    assert ("z", "en", "v1") not in totals() and totals()[("b", "en", "v1")] == (1, 12)
