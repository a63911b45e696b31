"""Prefix trie of conversations that share their beginnings.

A conversation may begin with the first turns of another one.  Such rebuilt
conversations are never written out: every run of turns has a fingerprint, an
element of a monoid (its hash, and a multiplier raised to its length), and the
fingerprint of a rebuilt prefix is the product of the shared head's and the own
turns'.  Both come from one running product over all stored turns, since the
product of any run follows from the running products at its two ends.

Conversations with equal fingerprints at a depth meet in one node.  A node is
accepted once all its members name the same stored turn content and the same
parent; contents with equal hashes are compared as texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.ordering import running_total
from courtside.session import cut_lineage

LONGEST_HEAD = 5

# Odd multipliers of the two hashes, which are computed modulo 2**64.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_PIECE_IDS = 1024
_NODE = ["depth", "print0", "print1"]


def _power(base: int, exponent: np.ndarray) -> np.ndarray:
    out, square, left = np.ones(len(exponent), np.uint64), base, exponent.astype(np.int64)
    while left.any():
        out = np.where(left & 1, out * np.uint64(square), out)
        square, left = square * square % 2**64, left >> 1
    return out


def _bits(column: pd.Series) -> np.ndarray:
    return column.to_numpy(np.int64).view(np.uint64)


def running_products(ordered: DataFrame) -> DataFrame:
    """Number the rows of ``ordered``, sorted over its partitions, and add the product of all turns up to each.

    Each partition multiplies its own turns; one product per partition passes
    through the driver to join them, so no conversation needs a task of its own.
    Adds ``place``, and for both hashes ``state`` (with the turn) and ``before``.
    """
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, at, held = TaskContext.get().partitionId(), 0, [np.uint64(0), np.uint64(0)]
        for batch in batches:
            step = np.arange(1, len(batch) + 1)
            new = {"part": part, "place": at + step}
            for k, base in enumerate(_MULTIPLIERS if len(batch) else ()):
                state = (held[k] + np.cumsum(_bits(batch[f"turn{k}"]) * _power(pow(base, -1, 2**64), step))) * _power(base, step)
                new |= {f"before{k}": np.append(held[k], state[:-1]).view(np.int64), f"state{k}": state.view(np.int64)}
                held[k] = state[-1]
            at += len(batch)
            if len(batch):
                yield batch.assign(**new)

    kinds = ", ".join(f"{c} {t}" for c, t in ordered.dtypes)
    local = cut_lineage(ordered.mapInPandas(
        multiply, f"{kinds}, part long, place long, before0 long, before1 long, state0 long, state1 long"))
    parts = sorted(local.groupBy("part").agg(F.max(F.struct("place", "state0", "state1")).alias("end")).collect())
    earlier, total, product = {}, 0, [0, 0]
    for part, (size, *states) in parts:
        earlier[part] = (total, *product)
        total += size
        product = [(p * pow(base, size, 2**64) + s) % 2**64 for p, base, s in zip(product, _MULTIPLIERS, states)]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = pd.DataFrame([earlier[p] for p in batch["part"].unique()], index=batch["part"].unique(), dtype=np.uint64)
            first, place = first.loc[batch["part"]], batch["place"].to_numpy()
            for k, base in enumerate(_MULTIPLIERS):
                for name, steps in ((f"before{k}", place - 1), (f"state{k}", place)):
                    batch[name] = (first[k + 1].to_numpy() * _power(base, steps) + _bits(batch[name])).view(np.int64)
            yield batch.assign(place=place + first[0].to_numpy(np.int64)).drop(columns="part")

    return local.mapInPandas(join, f"{kinds}, place long, before0 long, before1 long, state0 long, state1 long")


def _fingerprints(rows: DataFrame) -> DataFrame:
    """Multiply each row's head and own turns: adds the ``print`` of its prefix and of the ``parent`` one turn shorter."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, head = batch["own"].to_numpy(), batch["head"].to_numpy()
            out = batch[["conv_id", "depth", "turn0", "turn1", "chars", "ends"]].copy()
            for k, base in enumerate(_MULTIPLIERS):
                shared = _bits(batch[f"head_end{k}"]) - _bits(batch[f"head_start{k}"]) * _power(base, head) - _bits(batch[f"skipped{k}"])
                out[f"print{k}"] = (_bits(batch[f"state{k}"]) + shared * _power(base, own)).view(np.int64)
                out[f"parent{k}"] = (_bits(batch[f"before{k}"]) + shared * _power(base, np.maximum(own - 1, 0))).view(np.int64)
            yield out

    return rows.mapInPandas(multiply, "conv_id long, depth long, turn0 long, turn1 long, chars long, ends boolean, "
                                      "print0 long, parent0 long, print1 long, parent1 long")


def _members(turns: DataFrame, base: Column, head: Column, longest_head: int, seed: int) -> tuple[DataFrame, bool]:
    """A row for each conversation and depth of its rebuilt form, and whether different turns share a hash."""
    hashes = [F.xxhash64(F.lit(seed + k), "role", "text").alias(f"turn{k}") for k in (0, 1)]
    hashed = turns.select("*", *hashes)
    clash = hashed.groupBy("turn0", "turn1").agg(
        (F.min(F.struct("role", "text")) != F.max(F.struct("role", "text"))).alias("clash")).where("clash").limit(1).count()
    order = ["conv_id", F.col("turn").asc_nulls_first(), F.left("role", F.lit(64)), F.left("text", F.lit(64)), "turn0", "turn1"]
    ordered = hashed.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = cut_lineage(running_products(ordered.select("conv_id", "turn0", "turn1", F.char_length("text").cast("long").alias("chars"))))

    spans = cut_lineage(placed.groupBy("conv_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")))
    numbered = placed.join(spans, "conv_id").withColumn("at", F.col("place") - F.col("first") + 1)
    values = ["before0", "before1", "state0", "state1", "turn0", "turn1", "chars"]
    heads = cut_lineage(numbered.where(F.col("at") <= longest_head).groupBy("conv_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("at", *values))).alias("turns")))  # at most longest_head turns each
    given = heads.select(F.col("conv_id").alias("base"), F.col("turns").alias("given"))
    skip = F.least(F.coalesce(head, F.lit(0)).cast("long"), F.lit(longest_head))
    convs = heads.withColumn("base", base).withColumn("skip", skip).join(given, "base", "left")
    convs = convs.withColumn("head", F.least("skip", F.coalesce(F.size("given"), F.lit(0))).cast("long"))
    convs = convs.withColumn("given", F.slice("given", F.lit(1), F.col("head").cast("int")))
    last = F.try_element_at("given", F.col("head").cast("int"))
    start, zero = F.try_element_at("given", F.lit(1)), F.lit(0).cast("long")
    own_start, own_last = F.try_element_at("turns", F.lit(1)), F.try_element_at("turns", F.greatest("skip", F.lit(1)).cast("int"))
    state = lambda c, name: F.coalesce(c[name], zero)
    convs = cut_lineage(convs.select(
        "conv_id", "skip", "head", "given", (F.col("head") + F.greatest(F.col("size") - F.col("skip"), zero)).alias("length"),
        *[F.when(F.col("head") > 0, state(last, f"state{k}")).otherwise(zero).alias(f"head_end{k}") for k in (0, 1)],
        *[F.when(F.col("head") > 0, state(start, f"before{k}")).otherwise(zero).alias(f"head_start{k}") for k in (0, 1)],
        *[F.when(F.col("skip") > 0, state(own_last, f"state{k}")).otherwise(state(own_start, f"before{k}")).alias(f"skipped{k}")
          for k in (0, 1)]))

    joined = ["conv_id", "skip", "head", "length", *[f"{c}{k}" for c in ("head_end", "head_start", "skipped") for k in (0, 1)]]
    own = (numbered.join(convs.select(*joined), "conv_id").where(F.col("at") > F.col("skip"))
           .withColumn("own", F.col("at") - F.col("skip")).withColumn("depth", F.col("head") + F.col("own")))
    shared = (convs.select("conv_id", "length", *[F.col(f"head_start{k}").alias(f"skipped{k}") for k in (0, 1)], F.explode("given").alias("turn"))
              .select("*", "turn.*").withColumn("own", F.col("at").cast("long")).withColumn("depth", F.col("own")))
    root = convs.select("conv_id", "length", zero.alias("own"), zero.alias("depth"), *[zero.alias(c) for c in (*values, "skipped0", "skipped1")])
    columns = ["conv_id", "depth", "own", *values, "skipped0", "skipped1", (F.col("depth") == F.col("length")).alias("ends")]
    no_head = [zero.alias(c) for c in ("head", "head_end0", "head_end1", "head_start0", "head_start1")]
    rows = (own.select(*columns, *joined[2:3], *joined[4:8])
            .unionByName(shared.select(*columns, *no_head)).unionByName(root.select(*columns, *no_head)))
    return cut_lineage(_fingerprints(rows)), bool(clash)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end in each node, in order.

    Ids are joined into pieces where their sorted ranges lie; the hash then
    reads a node's pieces as a stream, so a node may hold any share of all ids.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                new = (batch[_NODE] != batch[_NODE].shift()).any(axis=1).cumsum()
                run = [new, np.arange(len(batch)) // _PIECE_IDS]
                out = batch.groupby(run, sort=False).agg({**dict.fromkeys(_NODE, "first"), "conv_id": ["first", lambda x: ",".join(map(str, x))]})
                yield out.set_axis([*_NODE, "first", "ids"], axis=1)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c] for c in _NODE), batch["ids"]):
                if key == node:
                    hashed.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, hashed.hexdigest()))
                node, hashed = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*_NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, hashed.hexdigest())], columns=[*_NODE, "ends_sha256"])

    key = "depth long, print0 long, print1 long"
    joined = (ends.select(*_NODE, "conv_id").repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id")
              .mapInPandas(pieces, f"{key}, first long, ids string"))
    return joined.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInPandas(digest, f"{key}, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None, longest_head: int = LONGEST_HEAD) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    With ``base`` and ``head``, expressions over ``conv_id``, a conversation's
    first ``head`` turns (at most ``longest_head``) give way to those of
    conversation ``base``: all of them if it has fewer, none if there is no such
    conversation.  Turns are ordered by ``turn`` (null first); those with equal
    numbers by role, then by how their texts begin.  A null role or text counts
    as empty, rows without a ``conv_id`` take no part, repeated rows are turns
    of their own, texts of any length are compared whole, and further columns
    are ignored.  An empty table has no prefixes.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its
    number of turns.  ``n_convs`` counts the conversations that begin with it,
    ``n_children`` and ``n_leaves`` the next nodes and the childless ones below,
    ``saved_tokens`` the characters of repeated turns from it on, and
    ``ends_sha256`` is the hash of the ids of conversations that end in it.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    base, head = F.col("conv_id") if base is None else base, F.lit(0) if head is None else head
    for seed in count(0, 2):  # a further pass only if different prefixes had equal fingerprints
        members, clash = _members(turns, base, head, longest_head, seed)
        same = ["parent0", "parent1", "turn0", "turn1"]
        nodes = cut_lineage(members.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
            F.count_if("ends").alias("n_ends"), *[F.min(c).alias(c) for c in same], *[F.max(c).alias(f"{c}_max") for c in same]))
        if not clash and not nodes.where(" or ".join(f"{c} != {c}_max" for c in same)).limit(1).count():
            break

    # Conversation c is the smallest member of the last nodes of its path.  What these save is summed from the end of the
    # path up to each of them; a node above adds the whole sum of every other member.
    value = (F.col("n_convs") - 1) * F.col("chars")
    own = running_total(nodes.select(*_NODE, "conv_id", value.alias("saved"), (F.col("n_ends") == F.col("n_convs")).alias("leaf")),
                        ["conv_id", "depth"], "saved", "so_far")
    own = cut_lineage(own)
    paths = cut_lineage(own.groupBy("conv_id").agg(F.sum("saved").alias("path"), F.max("so_far").alias("path_end"), F.count_if("leaf").alias("leaves")))
    below = own.join(paths, "conv_id").select(*_NODE, (F.col("path_end") - F.col("so_far") + F.col("saved") - F.col("path")).alias("rest"))
    sums = members.join(paths, "conv_id", "left").groupBy(*_NODE).agg(
        F.sum(F.coalesce("path", F.lit(0))).alias("paths"), F.sum(F.coalesce("leaves", F.lit(0))).alias("n_leaves"))

    above = [(F.col("depth") + 1).alias("depth"), F.col("print0").alias("parent0"), F.col("print1").alias("parent1")]
    parents = cut_lineage(nodes.where("n_ends < n_convs").select(*above, F.col("conv_id").alias("parent_conv_id")))
    children = nodes.where("depth > 0").groupBy("depth", "parent0", "parent1").agg(F.count(F.lit(1)).alias("n_children")).select(
        (F.col("depth") - 1).alias("depth"), F.col("parent0").alias("print0"), F.col("parent1").alias("print1"), "n_children")
    nothing = hashlib.sha256().hexdigest()
    return (nodes.select(*_NODE, "parent0", "parent1", "conv_id", "n_convs")
            .join(parents, ["depth", "parent0", "parent1"], "left").join(children, _NODE, "left")
            .join(below, _NODE).join(sums, _NODE).join(_id_digests(members.where("ends")), _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    F.col("n_leaves").cast("long").alias("n_leaves"), (F.col("paths") + F.col("rest")).cast("long").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
