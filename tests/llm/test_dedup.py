"""Near duplicates among texts and embeddings against brute force, on rows built here."""

import numpy as np
import xxhash

from courtside.llm import embeddings, simhash
from courtside.llm.bktree import Forest
from courtside.llm.components import connected_components
from courtside.llm.tables import split_buckets

DOCS = "doc_id long, text string, fingerprint string, component_id int"


def _components(ids, linked):
    """Smallest reachable id by plain search."""
    found = {}
    for start in sorted(ids):
        queue = [] if start in found else [start]
        while queue:
            x = queue.pop()
            if x not in found:
                found[x] = start
                queue += linked[x]
    return found


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_forest_finds_all_within_radius():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2 ** 63, 5, dtype=np.uint64)
    points = np.unique(np.concatenate([c ^ (np.uint64(1) << draw.integers(0, 64, (40, 3), dtype=np.uint64)).sum(axis=1) for c in centres]))
    tree = np.arange(len(points)) % 2
    q, p = Forest(points, tree).within(points, tree, 4)
    near = (np.bitwise_count(points[:, None] ^ points[None]) <= 4) & (tree[:, None] == tree[None])
    assert sorted(zip(q, p)) == sorted(zip(*np.nonzero(near)))


def test_documents_link_as_in_brute_force(spark):
    """Odd rows: null, empty and blank texts, fewer words than a shingle, copies, clashing column names, a repeated row."""
    draw = np.random.default_rng(2)
    word = lambda: "w%d" % draw.integers(0, 500)
    base = [[word() for _ in range(300)] for _ in range(6)]
    texts = [None, "", " \t\n", "Two words", "two  WORDS", "x" * 200_000]
    for words in base:
        for _ in range(5):
            changed = list(words)
            changed[draw.integers(0, 300)] = word()
            texts.append(" ".join(changed))
    rows = [(i * 7 % 101, t, "mine", -1) for i, t in enumerate(texts)]
    prints = {i: _plain_fingerprint(t) for i, t, *_ in rows}
    linked = {a: [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4] for a in prints}
    expected = _components(prints, linked)
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id here at all", "mine", -1)], DOCS)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    assert all(r["fingerprint"] % 2 ** 64 == prints[r["doc_id"]] and r["component_id"] == expected[r["doc_id"]]
               for r in got if r["doc_id"] is not None)
    assert len(set(expected.values())) < len(rows) - 10
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r[0] for r in kept.collect()), key=str) == sorted([*set(expected.values()), None], key=str)


def test_empty_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_small_trees_find_the_same_links(spark):
    """A bucket far beyond the tree size is cut into tiles without losing a link."""
    prints = [(1 << a) | (1 << b) for a in range(20) for b in range(a)]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = connected_components(simhash.near_links(nodes, distance=4, tree_size=16)).collect()
    assert {r["component"] for r in found} == {0} and len(found) == len(prints)


def test_every_pair_of_a_bucket_meets_once(spark):
    tiles = split_buckets(spark.range(50).selectExpr("id", "0 as bucket"), ["bucket"], "id", 8).collect()
    met = [tuple(sorted((a["id"], b["id"]))) for a in tiles for b in tiles
           if (a["low"], a["high"]) == (b["low"], b["high"]) and (a["own"], b["own"]) == (a["low"], a["high"]) and a["id"] != b["id"]]
    assert set(met) == {(a, b) for b in range(50) for a in range(b)}
    assert max(sum((t["low"], t["high"]) == k for t in tiles) for k in {(t["low"], t["high"]) for t in tiles}) < 50


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3), (101, 100)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_embeddings_link_as_in_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 16))
    vectors = [(centres[i % 30] + 0.12 * draw.standard_normal(16)).tolist() for i in range(300)]
    vectors += [vectors[0]] * 20 + [[2 * x for x in vectors[1]], [1e200 * x for x in vectors[2]]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    rows = list(enumerate(vectors + odd))
    x = np.array(vectors)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    linked = {i: list(np.flatnonzero(near[i])) if i < len(x) else [] for i, _ in rows}
    expected = _components(linked, linked)
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), bucket=40, part=16).collect()
    found = sum(r["n_links"] for r in got)
    assert len(got) == len(rows) and all(r["n_links"] <= len(linked[r["vec_id"]]) for r in got)
    assert found >= 0.995 * near.sum()
    assert sum(r["component_id"] == expected[r["vec_id"]] for r in got) >= len(rows) - 2
