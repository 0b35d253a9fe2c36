"""Tell the language of a text with a string kernel.

Two texts are as alike as the share of n-grams that both hold, over all lengths from one
to ``LONGEST`` bytes.  Ridge regression on this kernel gives a score per language, one
against the rest.  Instead of all training texts it compares with some landmarks only
(the Nyström approximation), so the model has a fixed size.  Whole batches of texts are
scored by matrix products: n-grams by landmarks, then landmarks by languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.words import slices

LONGEST = 4
GRAM_BITS = 12
#: Bounds of the model: languages (the most frequent ones), training texts and landmarks over all of them.
LANGUAGES = 128
TRAINING_TEXTS = 4096
LANDMARKS = 512
RIDGE = 1e-3
TEXTS_AT_ONCE = 256
UNDETERMINED = "und"


@dataclass
class Model:
    """Languages, the n-grams of each landmark (scaled to length one), and the weight of each landmark for each language."""

    names: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Which n-grams each text holds: a row per text, scaled to length one, some rows at a time.

    N-grams are hashed to ``2**GRAM_BITS`` columns per length.  Texts are taken whole.
    """
    size = 1 << GRAM_BITS
    some = (texts.slice(k, TEXTS_AT_ONCE) for k in range(0, len(texts), TEXTS_AT_ONCE))
    for _, data, offsets in chain.from_iterable(map(slices, some)):
        rows = len(offsets) - 1
        held = np.zeros((rows, LONGEST * size), np.float32)
        owner = np.repeat(np.arange(rows) * held.shape[1], np.diff(offsets))
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        grams = np.zeros(len(data), np.uint32)
        for n in range(1, LONGEST + 1):
            grams[: len(data) - n + 1] |= data[n - 1 :].astype(np.uint32) << np.uint32(8 * (n - 1))
            whole = left >= n
            column = (grams[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
            held.reshape(-1)[owner[whole] + (n - 1) * size + column] = 1
        yield held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def _scaled(packed: np.ndarray) -> np.ndarray:
    """Rows of ``presence`` from their bits."""
    held = np.unpackbits(packed, axis=1).astype(np.float32)
    held /= np.sqrt(held.sum(axis=1, keepdims=True))
    return held


def fit(names: list[str], known: np.ndarray, languages: np.ndarray) -> Model:
    """Ridge regression from ``known`` (the bits of a text's n-grams per row) to the number of its language."""
    place = np.zeros(len(known), int)
    for k in range(len(names)):
        place[languages == k] = np.arange(np.sum(languages == k))
    landmarks = _scaled(known[np.argsort(place, kind="stable")[:LANDMARKS]])
    between = (landmarks @ landmarks.T).astype(float)
    # Only a few texts at a time are spread out from their bits.
    to_all = np.concatenate([_scaled(known[k : k + TEXTS_AT_ONCE]) @ landmarks.T for k in range(0, len(known), TEXTS_AT_ONCE)]).astype(float)
    # Each language counts the same, however many texts it has.
    weight = (1 / np.maximum(np.bincount(languages, minlength=len(names)), 1))[languages][:, None]
    target = (languages[:, None] == np.arange(len(names))).astype(float)
    system = to_all.T @ (weight * to_all) + RIDGE * between + 1e-9 * np.eye(len(between))
    return Model(names, landmarks, np.linalg.solve(system, to_all.T @ (weight * target)).astype(np.float32))


def _folded(text: Column) -> Column:
    """Lower-cased text with its runs of other characters than letters as single spaces."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "), F.lit(" "))


def train(docs: DataFrame) -> Model:
    """Learn from ``docs`` (text, lang).

    Training texts are a sample with bounded size, drawn by the hash of the text and
    evenly over the ``LANGUAGES`` most frequent languages; copies of a text count once.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("draw"))
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")).orderBy(F.desc("texts"), "lang").limit(LANGUAGES).collect()
    names = sorted(row.lang for row in counts)
    if not names:
        return Model([], np.zeros((0, LONGEST << GRAM_BITS), np.float32), np.zeros((0, 0), np.float32))
    each = TRAINING_TEXTS // len(names)
    # Twice as many as needed pass the first draw, so the rest is small at any size.
    shares = docs.sparkSession.createDataFrame([(row.lang, names.index(row.lang), min(1.0, 2 * each / row.texts)) for row in counts], "lang string, number int, share double")
    drawn = labelled.join(F.broadcast(shares), "lang").filter(F.pmod("draw", F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.packbits(row > 0).tobytes() for held in presence(batch.column(2)) for row in held]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["number", "draw", "grams"])

    order = Window.partitionBy("number").orderBy("draw")
    texts = drawn.select("number", "draw", _folded(F.col("text"))).mapInArrow(read, "number int, draw long, grams binary").dropDuplicates(["number", "draw"])
    texts = texts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= each).orderBy("number", "place").toPandas()
    return fit(names, np.frombuffer(b"".join(texts["grams"]), np.uint8).reshape(len(texts), -1), texts["number"].to_numpy())


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for ``docs`` (doc_id, held_out, text), with a score from 0 to 1."""
    if not model.names:
        return docs.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks, weights = shared.value.landmarks.T, shared.value.weights
        for batch in batches:
            scores = np.concatenate([np.zeros((0, weights.shape[1]), np.float32), *(held @ landmarks @ weights for held in presence(batch.column(3)))])
            best, top = scores.argmax(axis=1), np.clip(scores.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(best, pa.int32()), pa.array(top, pa.float64())], ["doc_id", "held_out", "lettered", "best", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    texts = docs.select(F.col("doc_id").cast("long"), "held_out", lettered, _folded(F.col("text")))
    found = texts.mapInArrow(read, "doc_id long, held_out boolean, lettered boolean, best int, score double")
    language = F.element_at(F.array(*map(F.lit, model.names)), F.col("best") + 1)
    known = [F.when(F.col("lettered"), value).otherwise(other) for value, other in ((language, UNDETERMINED), (F.col("score"), 0.0))]
    return found.select("doc_id", "held_out", known[0].alias("lang_pred"), known[1].alias("score"))


def identify_languages(docs: DataFrame, in_training: Column) -> DataFrame:
    """Learn from the rows of ``docs`` where ``in_training`` holds, and tell the language of all.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns only matter to
    ``in_training``.  Returns a row per row: doc_id, held_out, lang_pred (a value of lang)
    and score.  Null texts and texts without a letter are ``und`` with score 0, as are all
    texts if nothing is labelled.  Rows with a null condition are held out, and rows with a
    null lang teach nothing.  Doc_ids may repeat or be null.
    """
    docs = docs.select("doc_id", (~F.coalesce(in_training, F.lit(False))).alias("held_out"), "text", "lang")
    return predict(docs.drop("lang"), train(docs.filter("not held_out")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    in_training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"), in_training)
