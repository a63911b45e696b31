"""Prefix tries against plain loops over turns that are made up for the tests."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int"


def _plain_trie(rows, shared=lambda c: (c - c % 100, zlib.crc32(str(c).encode()) % 6)):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [(role, text) for *_, role, text in sorted(found)] for c, found in turns.items()}
    whole = {c: turns.get(shared(c)[0], [])[:shared(c)[1]] + found[shared(c)[1]:] for c, found in turns.items()}
    members, below = defaultdict(list), defaultdict(list)
    for c, found in whole.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(c)
    for prefix in members:
        if prefix:
            below[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[p] for p in below[prefix]) or 1
        saved[prefix] = sum(saved[p] for p in below[prefix]) + (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(whole[c]) == len(prefix))
        out.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]),
                    len(below[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rebuilt(turns):
    conv_id = F.col("conv_id")
    return sorted((tuple(r) for r in trie.prefix_trie(turns, conv_id - conv_id % 100, F.crc32(conv_id.cast("string")) % 6).collect()), key=str)


def _rows(draw, conversations, kinds=3):
    rows = []
    for c in conversations:
        for turn in range(int(draw.integers(1, 9))):
            text = [None, "", "Ä long one", "b"][draw.integers(0, 4)] if draw.random() < 0.2 else f"text {draw.integers(0, kinds)}"
            rows.append((c, None if draw.random() < 0.1 else turn, [None, "user", "assistant"][draw.integers(0, 3)], text, 1))
    return rows


def test_trie_equals_plain_loops(spark):
    """Nulls, ties, repeated rows, a missing base, copies of one conversation and a column that clashes."""
    draw = np.random.default_rng(11)
    rows = _rows(draw, [*range(0, 40), *range(150, 190), 300, 1205], 2)
    rows += [rows[5], rows[5], (None, 0, "user", "x", 1), (7, 3, "user", "another", 1), (7, 3, "system", "another", 1)]
    rows += [(c, t, "user", f"copy {t}", 1) for c in range(500, 560) for t in range(6)]
    assert _rebuilt(spark.createDataFrame(rows, SCHEMA).repartition(5)) == _plain_trie(rows)


def test_long_conversation_spans_tasks(spark):
    draw = np.random.default_rng(12)
    rows = [(200, t, "user", f"turn {draw.integers(0, 5)}", 1) for t in range(900)] + _rows(draw, range(200, 210))
    rows += [(201, t + 50, "user", "x" * 300_000, 1) for t in range(2)]
    assert _rebuilt(spark.createDataFrame(rows, SCHEMA).repartition(7)) == _plain_trie(rows)


def test_plain_conversations_and_empty_table(spark):
    rows = _rows(np.random.default_rng(13), range(30), 2)
    turns = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in trie.prefix_trie(turns).collect()), key=str)
    assert got == _plain_trie(rows, lambda c: (c, 0))
    assert trie.prefix_trie(turns.limit(0)).count() == 0


def test_products_compose():
    """The running product of a run of turns does not depend on where the run stands."""
    draw = np.random.default_rng(14)
    for base in trie._MULTIPLIERS:
        turns = [int(x) for x in draw.integers(0, 2**63, 12)]
        product = lambda run: sum(x * pow(base, len(run) - 1 - i, 2**64) for i, x in enumerate(run)) % 2**64
        head, tail = turns[:5], turns[5:]
        assert (product(head) * int(trie._power(base, np.array([len(tail)]))[0]) + product(tail)) % 2**64 == product(turns)
