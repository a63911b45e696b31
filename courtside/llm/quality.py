"""Document quality by attention over passages (multiple-instance learning).

Labels exist for whole documents only.  Every passage of a document is encoded;
gated attention weighs the passages, and the weighted representation is scored.
Encoder, attention and score are learned together from document labels, on a
bounded sample; every document is then scored in the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import all_columns, free_name, read

TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.7
PASSAGE_BYTES = 512

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TRIGRAMS = 512
_CHUNK_BYTES = 1_000_000


def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Fine and coarse kind of every byte: letters, digits, spaces, each punctuation mark, and bytes beyond ASCII."""
    coarse = np.zeros(256, np.int64)
    for kind, chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r\t",
                                  _PUNCTUATION.encode(), bytes(range(128, 256))), 1):
        coarse[list(chars)] = kind
    fine = coarse.copy()
    fine[list(_PUNCTUATION.encode())] = 8 + np.arange(len(_PUNCTUATION))
    return fine, coarse


_FINE, _COARSE = _byte_kinds()
_FINE_KINDS = 8 + len(_PUNCTUATION)
FEATURES = _FINE_KINDS + 64 + 2


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of ``texts``, and the number of passages of each text (1 for an empty one).

    A passage has about ``PASSAGE_BYTES`` bytes.  Its features are the shares
    of kinds of characters and of their successions, and how varied its
    three-character sequences are.
    """
    sizes = np.array([len(x) for x in texts], np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(passages) - passages
    owner = np.repeat(np.arange(len(texts)), passages)
    step = np.arange(passages.sum()) - first[owner]
    length = (step + 1) * sizes[owner] // passages[owner] - step * sizes[owner] // passages[owner]
    data = np.frombuffer(b"".join(texts), np.uint8)
    place = np.repeat(np.arange(len(length)), length)
    n, total = len(length), np.maximum(length, 1)[:, None]

    count = lambda code, kinds: np.bincount(code, minlength=n * kinds).reshape(n, kinds)
    fine = count(place * _FINE_KINDS + _FINE[data], _FINE_KINDS) / total
    coarse = _COARSE[data]
    pairs = count(place[1:] * 64 + coarse[:-1] * 8 + coarse[1:], 64) / total
    wide = data.astype(np.int64)
    triple = (wide[:-2] * 40503 + wide[1:-1] * 2531 + wide[2:] * 17) % _TRIGRAMS
    seen = count(place[2:] * _TRIGRAMS + triple, _TRIGRAMS)
    varied = (seen > 0).sum(axis=1, keepdims=True) / np.minimum(total, _TRIGRAMS)
    repeated = np.sqrt((seen.astype(float) ** 2).sum(axis=1, keepdims=True)) / total
    return np.hstack([np.sqrt(fine), np.sqrt(pairs), varied, repeated]).astype(np.float32), passages


class PassageAttention:
    """Passage encoder, gated attention and logistic score, trained with Adam."""

    def __init__(self, features: int = FEATURES, hidden: int = 24, gates: int = 12, seed: int = 42):
        draw = np.random.default_rng(seed)
        shape = {"encode": (features, hidden), "bias": (hidden,), "value": (hidden, gates), "gate": (hidden, gates),
                 "attend": (gates,), "score": (hidden,), "offset": (1,)}
        self.mean, self.spread = np.zeros(features, np.float32), np.ones(features, np.float32)
        self.weights = {k: (draw.standard_normal(s) / np.sqrt(s[0]) if k not in ("bias", "offset") else np.zeros(s)).astype(np.float32)
                        for k, s in shape.items()}

    def _forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(passages) - passages
        owner = np.repeat(np.arange(len(passages)), passages)
        hidden = np.tanh((x - self.mean) / self.spread @ w["encode"] + w["bias"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        energy = (value * gate) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, first)[owner])
        share = energy / np.add.reduceat(energy, first)[owner]
        pooled = np.add.reduceat(share[:, None] * hidden, first)
        logit = np.clip(pooled @ w["score"] + w["offset"], -30, 30)
        return {"first": first, "owner": owner, "hidden": hidden, "value": value, "gate": gate, "share": share,
                "pooled": pooled, "p": 1 / (1 + np.exp(-logit))}

    def predict(self, x: np.ndarray, passages: np.ndarray) -> np.ndarray:
        return self._forward(x, passages)["p"].astype(float)

    def _gradients(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, s = self.weights, self._forward(x, passages)
        d_logit = (s["p"] - labels) / len(labels)
        d_pooled = np.outer(d_logit, w["score"])[s["owner"]]
        d_share = (s["hidden"] * d_pooled).sum(axis=1)
        d_energy = s["share"] * (d_share - np.add.reduceat(s["share"] * d_share, s["first"])[s["owner"]])
        d_product = np.outer(d_energy, w["attend"])
        d_value = d_product * s["gate"] * (1 - s["value"] ** 2)
        d_gate = d_product * s["value"] * s["gate"] * (1 - s["gate"])
        d_hidden = s["share"][:, None] * d_pooled + d_value @ w["value"].T + d_gate @ w["gate"].T
        d_input = d_hidden * (1 - s["hidden"] ** 2)
        return {"encode": ((x - self.mean) / self.spread).T @ d_input, "bias": d_input.sum(axis=0),
                "value": s["hidden"].T @ d_value, "gate": s["hidden"].T @ d_gate,
                "attend": (s["value"] * s["gate"]).T @ d_energy, "score": s["pooled"].T @ d_logit, "offset": d_logit.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 750, batch: int = 64, rate: float = 0.01,
            decay: float = 1e-3, seed: int = 42) -> PassageAttention:
        every = np.concatenate(bags)
        self.mean, self.spread = every.mean(axis=0), every.std(axis=0) + 0.05
        draw, step = np.random.default_rng(seed), 0
        batches = -(-len(bags) // batch)
        epochs = -(-steps // batches)
        slow = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for some in np.array_split(order, batches):
                found = self._gradients(np.concatenate([bags[i] for i in some]), np.array([len(bags[i]) for i in some]), labels[some])
                step += 1
                for k, g in found.items():
                    g = g + decay * self.weights[k]
                    slow[k] = 0.9 * slow[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= (rate * (1 - epoch / epochs) * (slow[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the ids, never used for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> PassageAttention | float:
    """Fit the classifier on at most ``documents`` labelled documents outside the held-out quarter.

    They are chosen by a hash of their id; their whole texts are used.  If all
    have the same label, that label is returned as the score of every document
    (0.5 if there are none).
    """
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(documents))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch.column(1).cast(pa.binary())]
            for text, doc_id, label in zip(texts, batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "quality": label, "features": encode_passages([text])[0].tobytes()}])

    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("quality").cast("long").alias("quality"))
    rows = chosen.mapInArrow(encode, "doc_id long, quality long, features binary").toPandas().sort_values("doc_id")
    values = rows["quality"].to_numpy().astype(np.float32)
    if len(set(values)) < 2:
        return float(values[0]) if len(values) else 0.5
    bags = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["features"]]
    return PassageAttention().fit(bags, values)


def score_quality(docs: DataFrame, model: PassageAttention | float, score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for better texts.

    Null texts score as empty ones.  A column that already has the name
    ``score`` is replaced; all others, and repeated rows, stay.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            if isinstance(model, float):
                yield pd.Series(np.full(len(series), model))
                continue
            scores, held, size = [], [], 0
            for text in series:
                held.append((text or "").encode())
                size += len(held[-1])
                if size > _CHUNK_BYTES:
                    scores.append(model.predict(*encode_passages(held)))
                    held, size = [], 0
            if held:
                scores.append(model.predict(*encode_passages(held)))
            yield pd.Series(np.concatenate(scores) if scores else np.empty(0))

    return docs.withColumn(score, F.pandas_udf(run, "double")(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose score reaches ``threshold``, by a classifier trained on their own labelled rows."""
    score = free_name(docs, "score")
    return score_quality(docs, train_quality(docs, labels), score).where(F.col(score) >= threshold).select(*all_columns(docs))


def quality_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
