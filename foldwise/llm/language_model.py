"""Score texts with a word-pair model whose counts live in a log-frequency Bloom filter.

The probability of word w after word v is::

    (1 - WORD_SHARE) * pairs(v, w) / pairs(v, any) + WORD_SHARE * p(w)

or p(w) alone after a word that was never seen; p(w) comes from add-one word counts.  Pair
counts are kept by power of two.  The filter stores a pair seen n times once for each level up to log2(n), and probing
level after level until one is missing gives its count back, within the level.

All pairs count.  Every worker gets the most frequent words and, in a filter of fixed size, as many
levels of their pairs as fit.  All other words and pairs of a text meet their
counts in a join, so the model grows with the corpus and what is sent to the workers does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import Words, mix, words
from foldwise.session import Scratch

FREQUENT_WORDS = 1 << 17
FILTER_BITS = 1 << 26
BITS_PER_ENTRY = 12
PROBES = 6
FILTER_TASKS = 4
WORD_SHARE = 0.7
END = mix(np.array([1], np.uint64))[0]
#: Stands for the word before in entries of single words.
ALONE = -1


class CountFilter:
    """Approximate counts of 64-bit keys, never less than the level that was stored; eight places a byte."""

    def __init__(self, bits: np.ndarray, lowest: int):
        self.bits, self.lowest = bits, lowest

    @classmethod
    def empty(cls, size: int, lowest: int) -> CountFilter:
        return cls(np.zeros(size // 8, np.uint8), lowest)

    def _places(self, keys: np.ndarray, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        drawn = mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        step = (drawn >> np.uint64(32)) | np.uint64(1)
        for i in range(PROBES):
            place = (drawn + np.uint64(i) * step) % np.uint64(8 * len(self.bits))
            yield (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, keys: np.ndarray, levels: np.ndarray) -> None:
        for level in range(self.lowest, int(levels.max(initial=-1)) + 1):
            for byte, bit in self._places(keys[levels >= level], level):
                np.bitwise_or.at(self.bits, byte, bit)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The middle of each key's level, or 0 for a key that isn't stored."""
        found, left, level = np.zeros(len(keys)), np.arange(len(keys)), self.lowest
        while len(left):
            there = np.ones(len(left), bool)
            for byte, bit in self._places(keys[left], level):
                there &= (self.bits[byte] & bit) > 0
            left = left[there]
            found[left] = middle(level)
            level += 1
        return found


def middle(level: int | np.ndarray) -> float | np.ndarray:
    """The count that stands for all counts from 2**level to 2**(level + 1) - 1."""
    return (3 * 2.0**level - 1) / 2


@dataclass
class Model:
    """What the workers need: frequent words by hash with their counts, their most frequent pairs, and totals."""

    known: np.ndarray
    counts: np.ndarray
    pairs: CountFilter
    after: np.ndarray
    tokens: int
    distinct: int

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among the frequent ones, or its hash."""
        at = np.searchsorted(self.known, hashes)
        at[at == len(self.known)] = 0
        return np.where(self.known[at] == hashes, at, hashes.view(np.int64)) if len(self.known) else hashes.view(np.int64)

    def frequent(self, codes: np.ndarray) -> np.ndarray:
        return (codes >= 0) & (codes < len(self.known))

    def words_before(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The code of the word before each word; texts begin after an end token."""
        before = np.roll(codes, 1)
        before[starts[:-1]] = self.codes(np.array([END]))
        return before


def _with_ends(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text followed by its end token, and where texts begin."""
    return np.insert(part.hashes, part.bounds[1:], END), part.bounds + np.arange(len(part.bounds))


def _tallied(*columns: np.ndarray) -> list[np.ndarray]:
    """The distinct rows of ``columns`` in order, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], 0)
    starts = np.flatnonzero(new)
    return [*(column[starts] for column in columns), np.diff(starts, append=len(order))]


def _gain(seen: Column, after: Column, share: Column) -> Column:
    """What a pair adds to the log10 probability of its second word, compared with a pair never seen."""
    return F.log10(1 + (1 - WORD_SHARE) / WORD_SHARE * seen / (after * share))


def train(tables: Scratch, docs: DataFrame, filter_bits: int = FILTER_BITS) -> tuple[Model, DataFrame]:
    """Count all words and word pairs of ``docs`` (text).

    Returns the model, and a table (before, word, alone, gain) of what it does not hold:
    ``alone`` for single words, whose ``before`` is ``ALONE``, and ``gain`` for pairs.
    """
    spark = docs.sparkSession

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate([np.zeros(0, np.uint64), *(_with_ends(part)[0] for part in words(batch.column(0)))])
            distinct, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["word", "n"])

    counted = tables.table(docs.select("text").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    model = Model(known[order], frequent["n"].to_numpy(np.int64)[order], CountFilter.empty(64, 0), np.zeros(len(known)), tokens, distinct)
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.codes(batch.column(0).to_numpy().view(np.uint64))), batch.column(1)], ["word", "n"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            befores, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in words(batch.column(0)):
                tokens, starts = _with_ends(part)
                codes.append(shared.value.codes(tokens))
                befores.append(shared.value.words_before(codes[-1], starts))
            yield pa.RecordBatch.from_arrays([*map(pa.array, _tallied(np.concatenate(befores), np.concatenate(codes)))], ["before", "word", "n"])

    def is_frequent(word: str) -> Column:
        return F.col(word).between(0, len(known) - 1)

    pairs = docs.select("text").mapInArrow(count_pairs, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))
    pairs = tables.table(pairs.select("before", "word", F.floor(F.log2("n") + 1e-9).cast("int").alias("level")))
    both = is_frequent("before") & is_frequent("word")
    by_level = {row.level: row.n for row in pairs.filter(both).groupBy("level").agg(F.count("*").alias("n")).collect()}
    lowest = 0
    while sum(n * (level - lowest + 1) for level, n in by_level.items() if level >= lowest) > filter_bits // BITS_PER_ENTRY:
        lowest += 1

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CountFilter.empty(filter_bits, lowest)
        for batch in batches:
            own.add(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([own.bits.tobytes()], pa.binary())], ["bits"])

    held = both & (F.col("level") >= lowest)
    keys = pairs.filter(held).select(F.col("before") * len(known) + F.col("word"), "level")
    model.pairs = CountFilter.empty(filter_bits, lowest)
    for row in keys.repartition(FILTER_TASKS).mapInArrow(fill, "bits binary").toLocalIterator():
        model.pairs.bits |= np.frombuffer(row.bits, np.uint8)

    seen = (F.pow(F.lit(2.0), F.col("level")) * 3 - 1) / 2
    after = tables.table(pairs.groupBy("before").agg(F.sum(seen).alias("after")))
    listed = after.filter(is_frequent("before")).toPandas()
    model.after[listed["before"].to_numpy(np.int64)] = listed["after"].to_numpy(float)

    encoded = counted.mapInArrow(encode, "word long, n long")
    gain = _gain(seen, F.col("after"), (F.col("n") + 1) / F.lit(float(tokens + distinct + 1)))
    columns = ["before", "word", F.lit(None).cast("double").alias("alone"), gain.alias("gain")]
    of_frequent = pairs.filter(both & ~held).join(F.broadcast(after.filter(is_frequent("before"))), "before").join(F.broadcast(encoded.filter(is_frequent("word"))), "word")
    of_others = pairs.filter(~both).join(after, "before").join(encoded, "word")
    alone = encoded.filter(~is_frequent("word")).select(F.lit(ALONE).cast("long").alias("before"), "word", F.log10(F.col("n") + 1).alias("alone"), F.lit(None).cast("double").alias("gain"))
    return model, tables.table(of_frequent.select(columns).union(of_others.select(columns)).union(alone), keep=True)


def score(tables: Scratch, docs: DataFrame, model: Model, others: DataFrame) -> DataFrame:
    """For ``docs`` (doc_id, held_out, text) n_tokens, n_known, base_score and score (log10 of the text's probability)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    total = float(np.log10(model.tokens + model.distinct + 1))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        log_counts = np.log10(model.counts + 1.0)
        for batch in batches:
            sums, lists, ends = [], [], [np.zeros(1, np.int64)]
            for part in words(batch.column(2)):
                tokens, starts = _with_ends(part)
                codes = model.codes(tokens)
                before = model.words_before(codes, starts)
                frequent = model.frequent(codes)
                both = np.flatnonzero(frequent & model.frequent(before))
                seen = model.pairs.counts((before[both] * len(model.known) + codes[both]).view(np.uint64))
                alone, gains, open_pairs = np.full(len(tokens), -total), np.zeros(len(tokens)), np.ones(len(tokens), bool)
                alone[frequent] += log_counts[codes[frequent]]
                # A filter with all levels tells that a pair was never seen.
                open_pairs[both if model.pairs.lowest == 0 else both[seen > 0]] = False
                both, seen = both[seen > 0], seen[seen > 0]
                gains[both] = np.log10(1 + (1 - WORD_SHARE) / WORD_SHARE * seen / (model.after[before[both]] * 10 ** alone[both]))
                sums.append([np.add.reduceat(x, starts[:-1]) for x in (np.ones(len(tokens), np.int64), frequent.astype(np.int64), alone, gains)])
                owners = np.repeat(np.arange(len(part)), np.diff(starts))
                rare = ~frequent
                owner, *columns = _tallied(
                    np.concatenate([owners[rare], owners[open_pairs]]),
                    np.concatenate([np.full(rare.sum(), ALONE), before[open_pairs]]),
                    np.concatenate([codes[rare], codes[open_pairs]]),
                )
                lists.append(columns)
                ends.append(ends[-1][-1] + np.searchsorted(owner, np.arange(len(part)), "right"))
            if sums:
                offsets = pa.array(np.concatenate(ends), pa.int32())
                looked_up = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in zip(*lists)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(np.concatenate(x)) for x in zip(*sums)), *looked_up], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "gain", "befores", "words", "times"]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, gain double, befores array<long>, words array<long>, times array<long>"
    rated = docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(rate, schema).withColumn("row", F.monotonically_increasing_id())
    rated = tables.table(rated, keep=True)
    open_entries = rated.select("row", F.explode(F.arrays_zip("befores", "words", "times")).alias("w")).select("row", F.col("w.befores").alias("before"), F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    more = open_entries.join(others, ["before", "word"]).groupBy("row").agg(
        F.sum(F.when(F.col("alone").isNotNull(), F.col("times"))).alias("more_known"),
        F.sum(F.col("times") * F.col("alone")).alias("more_base"),
        F.sum(F.col("times") * F.col("gain")).alias("more_gain"),
    )
    summed = rated.drop("befores", "words", "times").join(more, "row", "left").fillna(0, ["more_known", "more_base", "more_gain"])
    summed = summed.select("doc_id", "held_out", "n_tokens", *((F.col(a) + F.col(b)).alias(a) for a, b in [("n_known", "more_known"), ("base_score", "more_base"), ("gain", "more_gain")]))
    # As many words follow a known word as there are known words, since texts begin after an end token.
    return summed.select("doc_id", "held_out", "n_tokens", "n_known", "base_score", (F.col("base_score") + F.col("n_known") * float(np.log10(WORD_SHARE)) + F.col("gain")).alias("score"))


def score_documents(docs: DataFrame, in_training: Column, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Learn from the rows of ``docs`` where ``in_training`` holds, and score all of them.

    ``docs`` needs ``doc_id`` and ``text``; other columns only matter to
    ``in_training``.  Returns a row per row: doc_id, held_out, n_tokens (its words
    and one end token), n_known (those seen in training), train_tokens,
    base_score (add-one word counts alone) and score (with word pairs).  A null or
    empty text is the end token alone.  Rows with a null condition are held out.
    Doc_ids may repeat or be null.  With nothing to learn from, all words are
    unknown; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", (~F.coalesce(in_training, F.lit(False))).alias("held_out"), "text")
    with Scratch(docs.sparkSession, "language-model") as tables:
        model, others = train(tables, docs.filter("not held_out"), filter_bits)
        scored = score(tables, docs, model, others)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of every document; a seventh of them is held out from learning."""
    in_training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), in_training)
