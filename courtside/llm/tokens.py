"""Token ids of a corpus in ORC files, in document order.

ORC stores the ids with integer run-length encoding in stripes that tasks read
in parallel; row indexes and Bloom filters on ``doc_id`` let a lookup skip the
stripes and row groups without the wanted documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read
from courtside.session import cut_lineage, new_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

_BATCH_BYTES = 16_000_000


class TextEncoder:
    """Encodes texts with a byte-level ``tokenizers`` file, remembering the ids of words.

    Its pre-tokenizer never joins what stands before a single space with what
    follows it, so the ids of a text are those of its words, each with the
    space before it.  Only new words are encoded, all those of a text in one
    call; each begins at the token that holds its space.  Texts with other
    white space before a space or at the end are encoded as a whole, and so are
    those that may hold an added token such as an end-of-text mark, which has
    an id of its own wherever it stands.
    ``remembered`` bounds the number of known words.
    """

    _SPACE = "\u0120"  # how the vocabulary writes the space byte
    _GAPS = ("\u180e", "\ufeff")  # white space to some versions of Unicode

    def __init__(self, path: str, remembered: int = 1_300_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # The longest part without a space: words that lack it hold no added token in any order.
        self.added = [max(x.content.split(" "), key=len) for x in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(self._SPACE)]] = True
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def _encode(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.asarray(found[0].ids, dtype="<u4")

    def __call__(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        text = text or ""
        if any(part in text for part in self.added):
            return self._encode(text).tobytes()
        first, *words = text.split(" ")
        ids = list(map(self.known.get, words))
        missing = [i for i, x in enumerate(ids) if x is None]
        new = list(dict.fromkeys(map(words.__getitem__, missing)))
        if any(not w or w[-1].isspace() or w[-1] in self._GAPS for w in (first or "-", *new)):
            return self._encode(text).tobytes()
        found = self._encode(" ".join([first, *new]))
        data, starts = found.tobytes(), (np.flatnonzero(self.opens[found]) * 4).tolist()
        head = data[:starts[0]] if starts else data
        if new:
            fresh = dict(zip(new, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])], strict=True))
            for i in missing:
                ids[i] = fresh[words[i]]
            if len(self.known) < self.remembered:  # common words come early; rare ones are not worth the room
                self.known.update(fresh)
        return head + b"".join(ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per task process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token ids of every row of ``docs`` to ORC files under ``path``, by ascending ``doc_id``.

    Each row has ``doc_id``, ``part`` (the file's place in the order),
    ``part_start`` (ids of that file before this document) and ``ids``, which
    end with ``end_id``.  Null texts count as empty.  Rows without a ``doc_id``
    come first; repeated rows are written as often as they occur.
    """
    schema = "doc_id long, part int, part_start long, ids array<int>"
    arrow = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()), ("ids", pa.list_(pa.int32()))])
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0

        def packed(doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
            sizes = np.array([len(x) // 4 for x in ids])
            ends = np.cumsum(sizes)
            values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)
            return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(np.full(len(ids), part, np.int32)),
                                               pa.array(before + ends - sizes), lists], schema=arrow)

        for batch in batches:
            doc_ids, ids, held = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(encode_text(text.as_py()) + end)
                doc_ids.append(doc_id.as_py())
                held += len(ids[-1])
                if held >= _BATCH_BYTES:
                    yield packed(doc_ids, ids)
                    before += held // 4
                    doc_ids, ids, held = [], [], 0
            if ids:
                yield packed(doc_ids, ids)
                before += held // 4

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]  # the hash gives rows that share an id a fixed order
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, schema)
     .write.option("orc.compress", "zstd").option("orc.bloom.filter.columns", "doc_id")
     .option("orc.row.index.stride", "1000").orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """The written rows; with ``doc_ids`` only theirs, skipping stripes and row groups by their metadata."""
    rows = spark.read.schema("doc_id long, part int, part_start long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(*doc_ids))


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, read from the files."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            cuts, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(cuts).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    rows = cut_lineage(read_tokens(spark, path).mapInArrow(
        digest, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long"))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row per file
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def encode_and_digest(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the tokens of ``docs`` to a work folder and return their digest."""
    path = f"{new_work_dir(docs.sparkSession, 'tokens')}/orc"
    write_tokens(docs, path, tokenizer, end_id)
    return token_digest(docs.sparkSession, path)


def tokens_of_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as the ORC files hold them."""
    return encode_and_digest(read(spark, data_dir, "documents"), tokenizer_path())
