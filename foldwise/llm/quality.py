"""Quality rules: text statistics, and how far a text is from its language's usual shape.

Each language has two reference histograms: classes of characters, and common words.
They come from the texts closest to the language's medians, each counted once, so that
copies and a large minority of junk don't shift them.  A text is compared with every language by
Jensen-Shannon distance, and its nearest language counts, so wrong language tags do
no harm.  Histograms of few words vary by chance; short texts are given more room.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import Words, mix, ngram_hashes, not_blank, slices, words
from foldwise.session import Scratch

WORD_BITS = 14
COMMON_WORDS = 64
LEAST_REFERENCE_WORDS = 500
MAX_DISTANCE = 0.14
ROOM_FOR_FEW_WORDS = 1.7
SHARE_LEVELS = 1000
DISTANCE_STEPS = 200
SLICE_WORDS = 1 << 18

CLASSES = {"lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "blank": " \t\n\x0b\x0c\r", "stop": ".,;:!?'\"()-", "symbol": "#*$%&|<>"}
_CLASS = np.full(256, len(CLASSES), np.int64)  # all other ASCII
for _i, _chars in enumerate(CLASSES.values()):
    _CLASS[list(_chars.encode())] = _i
_CLASS[0xC0:] = len(CLASSES) + 1  # the first byte of a character beyond ASCII
_CLASS[0x80:0xC0] = len(CLASSES) + 2  # its further bytes, which are not counted
N_CLASSES = len(CLASSES) + 2

Reference = tuple[np.ndarray, np.ndarray, np.ndarray]


def _per_text(offsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])


def histograms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: class counts, and text and bucket of each word."""
    for part, (_, data, offsets) in zip(words(texts), slices(texts)):
        kinds = _CLASS[data]
        counts = np.stack([_per_text(offsets, kinds == k) for k in range(N_CLASSES)], 1)
        yield counts, part.owners(), (part.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _passing_texts(docs: DataFrame, min_words: int, max_repeated_percent: int) -> DataFrame:
    """(lang, text_id, classes, buckets) once for each text of a language that passes the base rules."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, row = batch.column(2), 0
            for part, (counts, owners, buckets) in zip(words(texts, fold_case=False), histograms(texts)):
                passes = ~_base_rules(part, owners, min_words, max_repeated_percent)[2]
                at = pa.array(row + np.flatnonzero(passes))
                row += len(part)
                ends = np.concatenate([[0], np.cumsum(np.diff(part.bounds)[passes])])
                classes = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * N_CLASSES), pa.array(counts[passes].ravel()))
                own = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(buckets[passes[owners]].astype(np.int16)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), classes, own], ["lang", "text_id", "classes", "buckets"])

    source = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.xxhash64("text").alias("text_id"), "text")
    return source.mapInArrow(read, "lang string, text_id long, classes array<long>, buckets array<short>").dropDuplicates(["lang", "text_id"])


def _tally(texts: DataFrame, cells: Callable[..., tuple[np.ndarray, np.ndarray]], size: int) -> DataFrame:
    """(lang, cell, n): sums over all texts of what ``cells`` finds, which is cells below ``size`` and amounts.

    ``cells`` takes a language, and for some of its texts class counts, and text and bucket of each word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            before = np.cumsum(np.append(0, pc.list_value_length(batch.column(2)).to_numpy()[:-1]))
            starts = np.unique(before // SLICE_WORDS, return_index=True)[1]
            for start, end in zip(starts, np.append(starts[1:], len(before))):
                part = batch.slice(start, end - start)
                for lang in part.column(0).unique().to_pylist():
                    own = part.filter(pc.equal(part.column(0), lang))
                    counts = own.column(1).flatten().to_numpy().reshape(-1, N_CLASSES)
                    owners = np.repeat(np.arange(len(counts)), pc.list_value_length(own.column(2)).to_numpy())
                    found, n = cells(lang, counts, owners, own.column(2).flatten().to_numpy().astype(np.int64))
                    total.setdefault(lang, np.zeros(size, np.int64))[:] += np.bincount(found, n, size).astype(np.int64)
        for lang, sums in total.items():
            full = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(full), pa.string()), pa.array(full), pa.array(sums[full])], ["lang", "cell", "n"])

    return texts.select("lang", "classes", "buckets").mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def _vectors(tally: DataFrame, size: int) -> dict[str, np.ndarray]:
    found: dict[str, np.ndarray] = {}
    for lang, cell, n in tally.collect():
        found.setdefault(lang, np.zeros(size, np.int64))[cell] = n
    return found


def _reference(classes: np.ndarray, common: np.ndarray, shares: np.ndarray) -> Reference:
    """The most common of these words, in the order of their buckets, with the shares of classes."""
    top = np.lexsort((-common, -shares))[:COMMON_WORDS]
    top = top[np.argsort(common[top])]
    return classes / max(classes.sum(), 1e-9), common[top], shares[top] / max(shares[top].sum(), 1)


def _medians(texts: DataFrame) -> dict[str, Reference]:
    """Per language the median share of each character class and of the words that most texts hold."""

    def holders(lang: str, counts: np.ndarray, owners: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = np.append(np.unique(owners << WORD_BITS | buckets) & ((1 << WORD_BITS) - 1), 1 << WORD_BITS)
        return held, np.append(np.ones(len(held) - 1), len(counts))

    held = _tally(texts, holders, (1 << WORD_BITS) + 1)
    sizes = held.filter(F.col("cell") == 1 << WORD_BITS).select("lang", F.col("n").alias("n_texts"))
    most: dict[str, list[int]] = {}
    for row in held.join(sizes, "lang").filter("2 * n > n_texts").select("lang", "cell").collect():
        most.setdefault(row.lang, []).append(row.cell)
    common = {lang: np.array(sorted(cells)[:-1], np.int64) for lang, cells in most.items()}  # the last counts texts
    n_places = N_CLASSES + max(map(len, common.values()), default=0)
    known = texts.sparkSession.sparkContext.broadcast(common)

    def shares(lang: str, counts: np.ndarray, owners: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = known.value[lang]
        place = np.full(1 << WORD_BITS, len(own))
        place[own] = np.arange(len(own))
        seen = np.bincount(owners * (len(own) + 1) + place[buckets], minlength=len(counts) * (len(own) + 1)).reshape(len(counts), -1)
        both = np.hstack([counts / np.maximum(counts.sum(1), 1)[:, None], seen[:, :-1] / np.maximum(seen.sum(1), 1)[:, None]])
        levels = np.round(np.sqrt(both) * (SHARE_LEVELS - 1)).astype(np.int64)  # finer for small shares
        return (np.arange(both.shape[1]) * SHARE_LEVELS + levels).ravel(), np.ones(both.size)

    medians = {}
    for lang, n in _vectors(_tally(texts, shares, n_places * SHARE_LEVELS), n_places * SHARE_LEVELS).items():
        below = np.cumsum(n.reshape(n_places, SHARE_LEVELS), 1)
        middle = ((below >= below[:, -1:] / 2).argmax(1) / (SHARE_LEVELS - 1)) ** 2
        medians[lang] = _reference(middle[:N_CLASSES], common[lang], middle[N_CLASSES:][: len(common[lang])])
    return medians


def language_references(docs: DataFrame, min_words: int, max_repeated_percent: int) -> dict[str, Reference]:
    """Per language the shares of character classes, its common word buckets and their shares.

    Each text that passes the base rules counts once, however often it is repeated.
    The references are summed over the half of a language's texts that is closest to
    its medians, so that unusual texts don't shift them while they are a minority.
    What is collected has a bounded size per language.
    """
    with Scratch(docs.sparkSession, "language-references") as tables:
        texts = tables.table(_passing_texts(docs, min_words, max_repeated_percent))
        medians = docs.sparkSession.sparkContext.broadcast(_medians(texts))

        def steps(lang: str, counts: np.ndarray, owners: np.ndarray, buckets: np.ndarray) -> np.ndarray:
            return np.round(_nearest(counts, owners, buckets, {lang: medians.value[lang]}) * DISTANCE_STEPS).astype(np.int64)

        def distances(lang: str, counts: np.ndarray, owners: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.append(steps(lang, counts, owners, buckets), DISTANCE_STEPS + 1), np.append(np.ones(len(counts)), len(owners))

        limits = {}
        for lang, n in _vectors(_tally(texts, distances, DISTANCE_STEPS + 2), DISTANCE_STEPS + 2).items():
            if n[-1] >= LEAST_REFERENCE_WORDS:
                limits[lang] = int(np.searchsorted(np.cumsum(n[:-1]), n[:-1].sum() / 2))

        def closest(lang: str, counts: np.ndarray, owners: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            near = steps(lang, counts, owners, buckets) <= limits.get(lang, -1)
            own = N_CLASSES + buckets[near[owners]]
            return np.concatenate([np.arange(N_CLASSES), own]), np.concatenate([counts[near].sum(0), np.ones(len(own))])

        sums = _tally(texts, closest, N_CLASSES + (1 << WORD_BITS))
        is_word = F.col("cell") >= N_CLASSES
        top = F.slice(F.sort_array(F.collect_list(F.when(is_word, F.struct("n", "cell"))), asc=False), 1, COMMON_WORDS)
        classes = F.collect_list(F.when(~is_word, F.struct("cell", "n")))
        references = {}
        for row in sums.groupBy("lang").agg(top.alias("top"), classes.alias("classes"), F.sum(F.when(is_word, F.col("n"))).alias("words")).filter("words > 0").collect():
            shares = np.zeros(N_CLASSES)
            for cell, n in row.classes:
                shares[cell] = n
            n, cells = np.array(row.top).T
            references[row.lang] = _reference(shares, cells - N_CLASSES, n / row.words)
    return references


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` from ``q``."""
    middle = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / middle), 0).sum(1)

    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _nearest(counts: np.ndarray, owners: np.ndarray, buckets: np.ndarray, references: dict) -> np.ndarray:
    n_words = np.maximum(np.bincount(owners, minlength=len(counts)), 1)[:, None]
    classes = counts / np.maximum(counts.sum(1), 1)[:, None]
    nearest = np.ones(len(counts))
    for shares, common, frequent in references.values():
        place = np.full(1 << WORD_BITS, len(common))
        place[common] = np.arange(len(common))
        seen = np.bincount(owners * (len(common) + 1) + place[buckets], minlength=len(counts) * (len(common) + 1)).reshape(len(counts), -1)
        by_word = distance(seen / n_words, np.append(frequent, 1 - frequent.sum()))
        nearest = np.minimum(nearest, (distance(classes, shares) + by_word) / 2)
    return nearest


def _repeated(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Per text, the words inside 3-word windows that it holds twice or more."""
    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        at = np.flatnonzero(owners[2:] == owners[:-2])
        grams = mix(ngram_hashes(hashes, 3)[at] + owners[at].astype(np.uint64))
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        again = at[times[which] > 1]
        for k in range(3):
            covered[again + k] = True
    return np.bincount(owners[covered], minlength=n)


def _base_rules(part: Words, owners: np.ndarray, min_words: int, max_repeated_percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its words, those in repeated windows, and whether it fails by them."""
    n_words = np.diff(part.bounds)
    repeats = _repeated(part.hashes, owners, len(part))
    return n_words, repeats, (n_words < min_words) | (100 * repeats > max_repeated_percent * n_words)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (doc_id, lang, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too few words, or too many in repeated windows), distance (from
    the nearest language reference; null when there is none) and kept.  Null and
    empty texts have no words and fail.  A null language is a language of its
    own; one with few words gives no reference.  Rows with repeated or null
    doc_ids are judged one by one; other columns are ignored.
    """
    references = docs.sparkSession.sparkContext.broadcast(language_references(docs, min_words, max_repeated_percent))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = batch.column(1), []
            exact = words(texts, fold_case=False)
            for part, (_, data, offsets), (counts, owners, buckets) in zip(exact, slices(texts), histograms(texts)):
                solid = not_blank(data)
                n_words, repeats, failed = _base_rules(part, owners, min_words, max_repeated_percent)
                chars = _per_text(offsets, solid & ((data & 0xC0) != 0x80))
                far = _nearest(counts, owners, buckets, references.value)
                room = ROOM_FOR_FEW_WORDS / np.sqrt(np.maximum(n_words, 1))
                kept = ~failed & ((far <= max_distance + room) | (not references.value))
                columns.append([n_words, chars, counts[:, list(CLASSES).index("symbol")], repeats, failed, far, kept])
            if columns:
                n_words, chars, symbols, repeats, failed, far, kept = map(np.concatenate, zip(*columns))
                lines = [_repeated_lines(x.as_py()) for x in texts]
                far = pa.array(far, mask=np.full(len(far), not references.value))
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, chars, symbols, lines, repeats, failed)), far, pa.array(kept)], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]
    schema = ", ".join(f"{name} long" for name in names[:6]) + ", base_failed boolean, distance double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
