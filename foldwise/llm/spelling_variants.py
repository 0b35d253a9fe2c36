"""Group the spelling variants of a corpus under their most frequent forms.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  The search runs on bitsets over a block of words: for each position and letter,
one bit per word tells whether it has that letter there.  A word is looked up letter by
letter, with two kinds of sets: the words that agree so far, and those that differ by
one letter so far, where an added letter shifts the later positions by one.  Each
operation on 64 bits moves 64 words on.

Near words agree in two of their three parts.  So words only have to meet others with
the same two parts, and these families stay small however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.line_runs import LOWER, UPPER
from foldwise.session import Scratch

PARTS = 3
DAMAGED_SHARE = 31
BLOCK_WORDS = 1024
STATE_WORDS = 1 << 18


def corpus_words(docs: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """(word, n) of the words with ``min_chars`` letters or more that occur ``min_count`` times.

    A word is a run of letters up to U+00FF, with A-Z lower-cased.  One in
    ``DAMAGED_SHARE`` loses a letter, drawn from doc_id and word, as by a slip of the pen.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.explode(runs).alias("run"))
    found = found.select("run", F.crc32(F.concat("doc_id", F.lit(":"), "run").cast("binary")).alias("draw"))
    at = (F.col("draw") % F.length("run")).cast("int")
    damaged = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("draw") % DAMAGED_SHARE == 0, damaged).otherwise(F.col("run"))
    return found.groupBy(word.alias("word")).agg(F.count("*").alias("n")).filter((F.length("word") >= min_chars) & (F.col("n") >= min_count))


def _bitsets(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one position: the bitset of each letter that occurs there, and each letter's row; row 0 is empty."""
    present = np.unique(letters)
    rows = np.zeros(256, np.int64)
    rows[present] = np.arange(1, len(present) + 1)
    holds = np.zeros((len(present) + 1, -(-len(letters) // 64) * 64), bool)
    holds[1:, : len(letters)] = present[:, None] == letters
    return np.packbits(holds, axis=1, bitorder="little").view(np.uint64), rows


def near_pairs(words: np.ndarray, part: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (a, b) where word b is word a with a letter replaced or added, first in ``part``.

    ``words`` has a row per word and a column per letter, with 0 as the last letter
    of the shorter words; all lengths differ by one at most.  Every pair that differs by
    an added letter comes once, and every other pair in both orders.
    """
    length = words.shape[1] - 1
    first, last = length * part // PARTS, length * (part + 1) // PARTS
    index = [_bitsets(words[:, i]) for i in range(length + 1)]
    short = index[length][0][index[length][1][0]]
    long = np.bitwise_or.reduce(index[length][0][1:]) & ~short
    asked = np.flatnonzero(words[:, length] == 0)
    step = max(1, STATE_WORDS // len(short))
    for some in (asked[k : k + step] for k in range(0, len(asked), step)):
        same = np.full((len(some), len(short)), ~np.uint64(0))
        replaced, added = np.zeros_like(same), np.zeros_like(same)
        for i in range(length):
            letters = words[some, i]
            here, after = (bits[rows[letters]] for bits, rows in index[i : i + 2])
            replaced &= here
            if first <= i < last:
                replaced |= same & ~here
                added |= same
            added &= after
            same &= here
            if i == last - 1 and part < PARTS - 1:
                later = same.copy()
        # Words that still agree after this part differ first in a later one.
        added = added | same if part == PARTS - 1 else added & ~later
        near = (replaced & short) | (added & long)
        a, block = np.nonzero(near)
        bits = np.unpackbits(near[a, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, bit = np.nonzero(bits)
        yield some[a[pair]], block[pair] * 64 + bit


def _summary(words: np.ndarray, n: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with near ones: their places, how many are near, and the place of the most frequent of these."""
    order = np.lexsort((np.ascontiguousarray(words).view(f"S{words.shape[1]}")[:, 0], -n))
    rank = np.empty(len(n), np.int64)
    rank[order] = np.arange(len(n))
    n_near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    for a, b in near_pairs(words, part):
        added = words[b, -1] != 0
        a, b = np.concatenate([a, b[added]]), np.concatenate([b, a[added]])
        n_near += np.bincount(a, minlength=len(n))
        np.minimum.at(best, a, rank[b])
    found = np.flatnonzero(n_near)
    return found, n_near[found], order[best[found]]


def _matrix(words: pa.Array, length: int) -> np.ndarray:
    """A row of ``length + 1`` letters for each word of ``length`` or ``length + 1`` letters."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    letters = np.append(np.frombuffer(words.buffers()[2], np.uint8)[: ends[-1]], np.uint8(0))
    matrix = letters[ends[:-1, None] + np.arange(length + 1)]
    matrix[np.diff(ends) == length, length] = 0
    return matrix


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by length, part and family into blocks of whole families.

    A block has one length and part.  Words alone in their family are left out.
    """
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        held += [batch] if batch is not None else []
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        length, part, family = (rows.column(k).to_numpy() for k in range(3))
        kind = length * PARTS + part
        ends = np.flatnonzero((np.diff(kind) != 0) | (np.diff(family) != 0)) + 1
        whole = (ends[-1] if len(ends) else 0) if batch is not None else len(rows)
        ends = ends if batch is not None else np.append(ends, len(rows))
        sizes = np.diff(ends, prepend=0)
        shared, kind = rows.slice(0, whole).filter(pa.array(np.repeat(sizes > 1, sizes))), kind[:whole][np.repeat(sizes > 1, sizes)]
        ends = np.cumsum(sizes[sizes > 1])
        start = 0
        while start < len(shared):
            limit = min(start + BLOCK_WORDS, np.searchsorted(kind, kind[start], "right"))
            # The first family comes whole, however large it is.
            end = ends[max(np.searchsorted(ends, limit, "right") - 1, np.searchsorted(ends, start, "right"))]
            yield shared.slice(start, end - start)
            start = end
        held = rows.slice(whole).to_batches()


def near_words(vocabulary: DataFrame, min_chars: int) -> DataFrame:
    """(word, n_near, form, form_n) for each word of ``vocabulary`` (word, n) that has near ones.

    ``form`` is the near word with the largest n, and the first of these in the order
    of code points.  Words are distinct and have letters up to U+00FF.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words, n = block.column(3).combine_chunks().cast(pa.binary()), block.column(4).to_numpy()
            found, n_near, best = _summary(_matrix(words, block.column(0)[0].as_py()), n, block.column(1)[0].as_py())
            yield pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(n_near), words.take(pa.array(best)), pa.array(n[best])], ["word", "n_near", "form", "form_n"])

    # A word meets those of its own length and longer ones, and then the shorter ones.
    lengths = F.explode(F.filter(F.array(F.length("word") - 1, F.length("word")), lambda length: length >= min_chars))
    rows = vocabulary.select("word", "n", lengths.alias("length")).select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    first, last = (F.floor(F.col("length") * (F.col("part") + k) / PARTS).cast("int") for k in (0, 1))
    rest = F.col("length") - last
    agree = F.xxhash64(F.substring("word", F.lit(1), first), F.substring("word", F.length("word") - rest + 1, rest))
    rows = rows.select("length", "part", agree.alias("family"), F.encode("word", "ISO-8859-1").alias("word"), "n")
    rows = rows.repartition("length", "part", "family").sortWithinPartitions("length", "part", "family")
    found = rows.mapInArrow(search, "word binary, n_near long, form binary, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    word, form = (F.decode(name, "ISO-8859-1") for name in ("word", "best.form"))
    return found.select(word.alias("word"), "n_near", form.alias("form"), (-F.col("best.n")).alias("form_n"))


def follow(tables: Scratch, forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form), where the forms of forms lead to the root.

    Each turn doubles the steps taken, so few turns are enough.
    """
    reached = tables.table(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not reached.filter("moved").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = tables.table(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return reached.select("word", "root")


def spelling_variants(docs: DataFrame, min_chars: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Find for each word of the corpus the form that it is a rare variant of.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row for
    every word (see ``corpus_words``): word, form, root, n, n_near (how many words are
    near) and form_n.  The form is the near word with the largest n, if this is at least
    ``times`` the word's own; else form and form_n are null.  Root is the end of the chain of
    forms, or the word itself.  Repeated rows count each time; a null text has no
    words, and a null doc_id counts as an empty one.  No words give an empty result.
    """
    with Scratch(docs.sparkSession, "spelling-variants") as tables:
        vocabulary = tables.table(corpus_words(docs, min_chars, min_count))
        usual = F.col("form_n") >= times * F.col("n")
        words = vocabulary.join(near_words(vocabulary, min_chars), "word", "left")
        words = tables.table(words.select("word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")))
        roots = follow(tables, words.filter("form is not null"))
        result = words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
        return tables.table(result, keep=True)


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among all words of ``documents`` with seven letters or more."""
    return spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"))
