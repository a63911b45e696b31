"""Toxic sentences, learned from document labels (multiple-instance learning).

Labels exist for whole documents only.  Every sentence has a probability of its
own, and a document is toxic if at least one sentence is: the sentences'
probabilities are combined by noisy-or, and the loss of the document's label
trains the sentence score through it.  The trained score then also tells which
sentences make a document toxic.

A sentence is seen as the set of its byte sequences of a few lengths, so the
score needs no word list and knows inflected words by their stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.quality import is_held_out
from courtside.llm.tables import read
from courtside.session import cut_lineage

THRESHOLD = 0.3
TRAINING_DOCUMENTS = 8000
TRAINING_BYTES = 200_000
FEATURES = 2048

_LENGTHS = (4, 6, 8)
_BITS = 22
_PIECE = 1_000_000
_ENDS = ".!?\n\r"
_WIDE_ENDS = "。！？"
_LETTERS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
_BREAKS = bytes(int(i < 128 and chr(i) in _ENDS) for i in range(256))
_SENTENCES = "array<struct<start: long, end: long, score: double>>"


def _lower(text: str) -> bytes:
    """UTF-8 of ``text`` in lower case with as many characters as before, and one byte for every end of a sentence."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    if not low.isascii():
        for mark in _WIDE_ENDS:
            low = low.replace(mark, ".")
    return low.encode("utf-8", "replace")


def sequences(text: bytes) -> tuple[np.ndarray, list[tuple[int, np.ndarray]], np.ndarray]:
    """The sentence of every byte, the hashed byte sequences of each length from there on, and where each sentence begins.

    All but letters and digits count as spaces, and so do the ends of a sentence.
    """
    padded = b" " + text + b" "
    shape = np.frombuffer(padded.translate(_LETTERS), np.uint8).astype(np.uint64)
    breaks = np.frombuffer(padded.translate(_BREAKS), np.uint8)
    sentence = np.cumsum(breaks, dtype=np.int32)
    packed = {1: shape}
    for n in (1, 2, 4):
        packed[2 * n] = packed[n][:-n] | packed[n][n:] << np.uint64(8 * n)
    packed[6] = packed[4][:-2] | packed[2][4:] << np.uint64(32)
    hashed = [(n, (packed[n] * np.uint64(0x9E3779B97F4A7C15 + 2 * n) >> np.uint64(64 - _BITS)).astype(np.int32)) for n in _LENGTHS]
    starts = np.concatenate([[0], np.flatnonzero(breaks)])
    return sentence, hashed, np.minimum(starts, len(text))


def _distinct(text: bytes) -> np.ndarray:
    """Distinct sequences that lie within one sentence of ``text``."""
    sentence, hashed, _ = sequences(text)
    return np.unique(np.concatenate([x[sentence[:len(x)] == sentence[n - 2:len(x) + n - 2]] for n, x in hashed]))


@dataclass
class SentenceModel:
    """Logistic score of a sentence from the known sequences it holds."""

    known: np.ndarray
    weights: np.ndarray
    offset: float

    def lookup(self) -> np.ndarray:
        """Place of each hash among the known sequences, -1 for others."""
        table = np.full(1 << _BITS, -1, np.int16)
        table[self.known] = np.arange(len(self.known), dtype=np.int16)
        return table

    def evidence(self, text: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sentence and known sequence of every distinct such pair in ``text``, and where each sentence begins."""
        sentence, hashed, starts = sequences(text)
        pairs = []
        for n, x in hashed:
            found = table.take(x)
            at = np.flatnonzero(found >= 0)
            at = at[sentence[at] == sentence[at + n - 2]]
            pairs.append(sentence[at].astype(np.int64) * len(self.known) + found[at])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // max(1, len(self.known)), pairs % max(1, len(self.known)), starts

    def fit(self, bags: list[tuple[np.ndarray, np.ndarray, int]], toxic: np.ndarray, share: np.ndarray, steps: int = 400,
            rate: float = 0.1, decay: float = 1e-5, left_out: float = 0.25, seed: int = 42) -> SentenceModel:
        """Train on documents given as (sentence, known sequence, number of sentences).

        ``share`` weighs the documents.  In each step a part of the sequences is
        left out, so that each learns to tell a toxic sentence on its own.
        """
        sentence, sequence, owner, times, first = [], [], [], [], 0
        for i, (at, which, total) in enumerate(bags):
            names, place = np.unique(at, return_inverse=True)
            sentence.append(place + first)
            sequence.append(which)
            owner.append(np.full(len(names) + 1, i))
            times.append(np.append(np.ones(len(names)), total - len(names)))  # sentences without evidence count together
            first += len(names) + 1
        sentence, sequence, owner, times = map(np.concatenate, (sentence, sequence, owner, times))
        share, draw = share / share.sum(), np.random.default_rng(seed)
        value = np.append(self.weights, self.offset)
        slow, square = np.zeros_like(value), np.zeros_like(value)
        for step in range(1, steps + 1):
            used = draw.random(len(self.known)) >= left_out
            logit = np.clip(np.bincount(sentence, (value[:-1] * used)[sequence], first) + value[-1], -60, 60)
            none = np.clip(np.bincount(owner, times * np.logaddexp(0, logit), len(bags)), 1e-12, 60)  # -log P(no toxic sentence)
            slope = share * np.where(toxic, -1 / np.expm1(none), 1.0)
            push = times * slope[owner] / (1 + np.exp(-logit))
            found = np.append(np.bincount(sequence, push[sentence], len(self.known)) * used + decay * value[:-1], push.sum())
            slow, square = 0.9 * slow + 0.1 * found, 0.99 * square + 0.01 * found ** 2
            value -= rate * (1 - step / steps) * (slow / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        self.weights, self.offset = value[:-1], float(value[-1])
        return self

    def sentence_logits(self, text: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds that each sentence is toxic, and where it begins."""
        sentence, sequence, starts = self.evidence(text, table)
        return np.bincount(sentence, self.weights[sequence], len(starts)) + self.offset, starts


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """A text in parts of bounded length that end where a sentence does; a longer sentence is cut."""
    start = 0
    while len(text) - start > _PIECE:
        end = max(text.rfind(mark, start, start + _PIECE) for mark in _ENDS + _WIDE_ENDS) + 1
        end = end if end > start else start + _PIECE
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def score_text(text: str, model: SentenceModel, table: np.ndarray, threshold: float) -> tuple[float, list[dict]]:
    """Noisy-or of a text's sentences, and the sentences that make it toxic."""
    none, found, best = 0.0, [], None
    for start, piece in _pieces(text):
        data = _lower(piece)
        logits, begins = model.sentence_logits(data, table)
        none += float(np.logaddexp(0, logits).sum())
        likely = np.flatnonzero(logits >= np.log(threshold / (1 - threshold)))
        top = int(np.argmax(logits))
        if len(likely) or best is None or logits[top] > best["logit"]:
            ends = np.append(begins[1:], len(data))
            chars = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
            span = lambda i: {"start": start + int(chars[begins[i]]), "end": start + int(chars[ends[i]]),
                              "score": float(1 / (1 + np.exp(-logits[i])))}
            found += [span(i) for i in likely]
            if best is None or logits[top] > best["logit"]:
                best = {"logit": logits[top]} | span(top)
    score = float(-np.expm1(-none))
    if score >= threshold and not found:
        found = [{k: best[k] for k in ("start", "end", "score")}]
    return score, found


def train_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, longest: int = TRAINING_BYTES,
                   features: int = FEATURES) -> SentenceModel | float:
    """Fit the sentence score on a bounded sample of labelled documents outside the held-out quarter.

    The sample has at most ``documents`` documents of up to ``longest`` bytes,
    half of them toxic where there are enough, chosen by a hash of their id; it
    is weighed back to the shares of all labelled documents.  The ``features``
    sequences that are most typical of toxic documents are known to the score.
    If the sample holds one label only, that label is returned as the score of
    every document (0 if there is none).
    """
    rated = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
             .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in rated.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id", F.lit("toxic sample")), F.col("doc_id")]
    some = [rated.where(F.col("toxic") == kind).orderBy(*order).limit(max(documents // 2, documents - totals.get(not kind, 0)))
            for kind in (True, False)]
    sample = cut_lineage(some[0].union(some[1]))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chosen = cut_lineage(docs.select("doc_id", text.alias("text")).where(F.octet_length("text") <= longest)
                         .join(sample, "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text"))
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return float(next(iter(sizes), 0))

    def typical(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << _BITS), np.int32)
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[int(toxic), _distinct(_lower(text))] += 1
        held = np.flatnonzero(seen.any(axis=0))
        for some in np.array_split(held, -(-len(held) // 100_000) or 1):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (some, seen[1, some], seen[0, some])], ["sequence", "toxic", "clean"])

    counts = (chosen.select("toxic", "text").mapInArrow(typical, "sequence long, toxic long, clean long")
              .groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    a, b = F.col("toxic") / sizes[True], F.col("clean") / sizes[False]
    apart = (a - b) / F.sqrt(a * (1 - a) / sizes[True] + b * (1 - b) / sizes[False] + 1e-6)
    known = (counts.where(F.col("toxic") >= 3).withColumn("apart", apart).where(F.col("apart") > 3)
             .orderBy(F.desc("apart"), "sequence").limit(features).toPandas()["sequence"].to_numpy(np.int64))
    model = SentenceModel(np.sort(known), np.zeros(len(known)), -5.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.lookup()
        for batch in batches:
            rows = []
            for doc_id, toxic, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                sentence, sequence, starts = model.evidence(_lower(text), table)
                rows.append({"doc_id": doc_id, "toxic": toxic, "sentence": sentence.astype(np.int32).tobytes(),
                             "sequence": sequence.astype(np.int16).tobytes(), "total": len(starts)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("toxic", pa.bool_()), ("sentence", pa.binary()),
                                                              ("sequence", pa.binary()), ("total", pa.int64())]))

    rows = chosen.mapInArrow(encode, "doc_id long, toxic boolean, sentence binary, sequence binary, total long").toPandas()
    rows = rows.sort_values(["doc_id", "total", "sentence", "sequence"])
    toxic = rows["toxic"].to_numpy(bool)
    share = np.where(toxic, totals[True] / sizes[True], totals[False] / sizes[False])
    bags = [(np.frombuffer(s, np.int32), np.frombuffer(q, np.int16), n) for s, q, n in zip(rows["sentence"], rows["sequence"], rows["total"])]
    return model.fit(bags, toxic, share)


def score_toxicity(docs: DataFrame, model: SentenceModel | float, threshold: float = THRESHOLD,
                   score: str = "score", sentences: str = "toxic_sentences") -> DataFrame:
    """``docs`` with the probability ``score`` that it is toxic, and the ``sentences`` behind it.

    A sentence is listed (start and end in characters, and its own probability)
    if it reaches ``threshold`` itself; a document that only does so through
    many doubtful sentences lists the likeliest.  Null texts score as empty
    ones, texts of any length are read whole, and repeated rows all stay.
    Columns of ``docs`` that have the new names are replaced.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = None if isinstance(model, float) else model.lookup()
        for series in texts:
            found = [(model, []) if table is None else score_text(text or "", model, table, threshold) for text in series]
            yield pd.DataFrame({"score": [x for x, _ in found], "sentences": [x for _, x in found]})

    judge = F.pandas_udf(run, f"score double, sentences {_SENTENCES}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (score.lower(), sentences.lower())]
    judged = docs.select(F.struct(*kept).alias("row"), judge(text).alias("judged"))
    return judged.select("row.*", F.col("judged.score").alias(score), F.col("judged.sentences").alias(sentences))


def toxicity_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending sentences of every document, and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                         "toxic_sentences")
