"""Pack tokenized documents into training sequences of one length.

All documents are laid end to end and cut every ``length`` tokens, so only the
last sequence is shorter.  The place of a document follows from two prefix sums:
its start within its partition, and the tokens of all partitions before that one.
Only one number per partition leaves its task.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.session import Scratch

WORDS_KEPT = 1_500_000


class WordIds:
    """The token ids of words, as little-endian 32-bit numbers.

    It fits tokenizers that ignore case and white space and part letters from
    punctuation, which makes a text's ids those of its words in order.  Each word
    is encoded once as long as no more than ``WORDS_KEPT`` words are known.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.ids: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        data = text.encode()
        # A text that may hold special tokens needs its case.
        words = (data if b"<|" in data else data.lower()).split()
        new = set(words).difference(self.ids)
        if new:
            if len(self.ids) > WORDS_KEPT:
                self.ids.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.ids.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        closed = {w for w in words if w[-1:] in (b",", b".") and w[-2:-1].isalnum()}
        alone = list((words - closed | {part for w in closed for part in (w[:-1], w[-1:])}).difference(self.ids))
        for word, found in zip(alone, self.tokenizer.encode_batch_fast([w.decode() for w in alone], add_special_tokens=False)):
            self.ids[word] = array("I", found.ids).tobytes()
        for word in closed:
            self.ids[word] = self.ids[word[:-1]] + self.ids[word[-1:]]


_KNOWN: dict[str, WordIds] = {}


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Per row doc_id, ids (binary, 32-bit little-endian, closed by ``end_id``), part and start.

    ``start`` is the number of tokens before the document in its partition ``part``.
    """
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _KNOWN:
            _KNOWN[tokenizer_file] = WordIds(tokenizer_file)
        known, part, start = _KNOWN[tokenizer_file], TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                ids = [known.encode(text or "") + end for text in rows.column(1).to_pylist()]
                ends = start + np.cumsum([0, *(len(x) // 4 for x in ids)])
                start = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array([part] * len(rows), pa.int32()), pa.array(ends[:-1], pa.int64())], ["doc_id", "ids", "part", "start"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, part int, start long")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row per piece: doc_id, start (tokens of its document before it), length, ids
    (binary, 32-bit little-endian), doc_tokens, sequence_id and offset, its place
    in the sequence.  Every row counts as a document, also one with a repeated or
    null doc_id; a null or empty text is the end token alone.  An empty table
    gives no pieces.
    """
    tables = Scratch(docs.sparkSession, "packing")
    tokens = tables.table(tokenize(docs, tokenizer_file, end_id), keep=True)
    size = (F.octet_length("ids") / 4).cast("long")
    parts = tokens.groupBy("part").agg(F.sum(size).alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    # One row per task of the scan: small at any input size.
    placed = tokens.join(F.broadcast(parts), "part").select("doc_id", "ids", size.alias("doc_tokens"), (F.col("before") + F.col("start")).alias("place"))
    last = F.floor((F.col("place") + F.col("doc_tokens") - 1) / length)
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("place") / length), last)))
    cut = cut.withColumn("begin", F.greatest("place", F.col("sequence_id") * length))
    cut = cut.withColumn("length", F.least(F.col("place") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length) - F.col("begin"))
    start = F.col("begin") - F.col("place")
    piece = F.substring("ids", (start * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return cut.select("doc_id", start.alias("start"), "length", piece.alias("ids"), "doc_tokens", "sequence_id", (F.col("begin") - F.col("sequence_id") * length).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of ``documents`` in sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
