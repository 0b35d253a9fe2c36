"""Toxicity scores from logistic regression on hashed word n-grams and skip-grams.

FTRL-proximal learning gives every weight its own rate and sets most of them to
exactly zero, so the model that goes to the workers is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import mix, words

HASH_BITS = 20
SAMPLE_ROWS = 20_000
PASSES = 5
RATE, SMOOTHING, L2 = 3.0, 1.0, 1.0
L1_PER_ROOT_ROW = 0.14

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text the hashes of its words, word pairs and pairs with a word between; 0 is the bias."""
    shift = np.uint64(64 - HASH_BITS)
    for part in words(texts, lambda data: _LETTER[data]):
        one = part.hashes
        kinds = [(one, 0), *((mix(one[:-gap] + mix(one[gap:] + np.uint64(gap))) if len(one) > gap else one[:0], gap) for gap in (1, 2))]
        for i in range(len(part)):
            a, b = part.bounds[i], part.bounds[i + 1]
            found = np.concatenate([hashes[a : max(a, b - gap)] for hashes, gap in kinds]) >> shift
            yield np.unique(np.append(found, np.uint64(0))).astype(np.int64)


def _probability(total: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """The weights after ``passes`` over the examples (feature numbers, 0 or 1).

    Chance moves a feature's sum by the root of the number of examples, and the
    L1 penalty grows with it.
    """
    least = L1_PER_ROOT_ROW * np.sqrt(len(examples))
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= least, 0, (np.sign(z) * least - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2))

    for _ in range(passes):
        for at, label in examples:
            own_z, own_n = z[at], n[at]
            w = weights(own_z, own_n)
            slope = _probability(w.sum()) - label
            z[at] = own_z + slope - (np.sqrt(own_n + slope**2) - np.sqrt(own_n)) / RATE * w
            n[at] = own_n + slope**2
    return weights(z, n)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[int, float]:
    """Non-zero weights learned from at most about ``sample_rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1).  Larger label tables are thinned by a
    hash of doc_id, so that the fit stays one small task.
    """
    labels = labels.select("doc_id", F.col("toxic").alias("label")).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, sample_rows / max(1, labels.count()))
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += zip(batch.column(0).to_pylist(), features(batch.column(1)), batch.column(2).to_pylist())
        rows.sort(key=lambda row: hash((row[0], 7)))
        weights = fit([row[1:] for row in rows])
        full = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(weights[full])], ["feature", "weight"])

    # The sample has a bounded number of rows, so it may go to all tasks and its texts to one.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return dict(texts.repartition(1).mapInArrow(learn, "feature long, weight double").toPandas().itertuples(index=False))


def score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """(doc_id, score) per row of ``docs``: the probability that its whole text is toxic.

    Null and empty texts get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << HASH_BITS)
        dense[np.fromiter(shared.value.keys(), np.int64)] = np.fromiter(shared.value.values(), float)
        for batch in batches:
            totals = np.array([dense[at].sum() for at in features(batch.column(1))], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_probability(totals))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside of the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
