"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

The join filters candidates with adaptive multi-match prefixes.  All n-grams
have one global order, rare ones first.  If two sets of sizes x and y are
similar enough, they share at least ``need(x)`` and ``need(y)`` n-grams, and so
the first ``x - need(x) + L`` n-grams of one and the first ``y - need(y) + L`` of
the other share at least L.  Every document picks its own L: a longer prefix
costs more postings but asks for more matches before a pair is verified.  A pair
is verified once it shares as many prefix n-grams as the smaller L of the two.
Texts that share too few prefix n-grams with all others together leave before any
pair is formed, and pairs whose parity bits differ too much leave before whole sets
are read; both bounds are exact.

Large groups of similar texts would have a quadratic number of pairs.  As the
result is the connected components, the job first links the holders of
much shared n-grams to a few pivots, and then looks only for pairs between
different components, which is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.words import bucket, shingle_sets, weighted_shingles
from foldwise.llm.words import words as split_words
from foldwise.session import Scratch

NGRAM_BUCKETS = 1 << 18
WORD_BUCKETS = 1 << 16
SIEVE_BITS = 22
MAX_MATCHES = 8
CHANCE_HOLDERS = 0.2
PIVOT_ROUNDS = 2
PAIRS_PER_POSTING = 10
LARGE_GROUP = 16
PARITY_BITS = 512


def _need(n: np.ndarray, percent: int) -> np.ndarray:
    """The fewest n-grams that a set of n shares with any similar set."""
    return -(-percent * n // 100)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of 64-bit integers."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def frequencies(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """How often n-grams and single words of each hash bucket occur, over all documents.

    The tables have ``NGRAM_BUCKETS`` and ``WORD_BUCKETS`` entries at every input size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(NGRAM_BUCKETS + WORD_BUCKETS, np.int64)
        for batch in batches:
            grams = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0), words)])
            single = np.concatenate([np.zeros(0, np.uint64), *(part.hashes for part in split_words(batch.column(0)))])
            seen[:NGRAM_BUCKETS] += np.bincount(bucket(grams, NGRAM_BUCKETS), minlength=NGRAM_BUCKETS)
            seen[NGRAM_BUCKETS:] += np.bincount(bucket(single, WORD_BUCKETS), minlength=WORD_BUCKETS)
        full = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(seen[full])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(NGRAM_BUCKETS + WORD_BUCKETS, np.int64)
    total[counts["bucket"]] = counts["n"]
    return total[:NGRAM_BUCKETS], total[NGRAM_BUCKETS:]


def prefix(grams: np.ndarray, common: np.ndarray, excess: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set of n-grams in the global order, and how many matches it asks for.

    ``excess`` is how many other documents seem to hold an n-gram of its bucket,
    and ``common`` how common its words are: of n-grams without an excess, those
    of rare words come first, as few documents share them by chance.  Even they
    have ``CHANCE_HOLDERS``.  With L matches the prefix meets ``sum(excess)``
    postings, and at most a ``1 / L`` share of them become pairs, each of which
    costs a look at whole sets.  The L with the least cost wins.
    """
    seen = excess[bucket(grams, len(excess))]
    order = np.lexsort((grams, common, seen))
    need = int(_need(len(grams), percent))
    shortest = len(grams) - need + 1
    met = np.cumsum(seen[order] + CHANCE_HOLDERS)[shortest - 1 : shortest - 1 + min(MAX_MATCHES, need)]
    matches = np.arange(1, len(met) + 1)
    best = int(np.argmin(met + matches + met / matches * len(grams) / 10))
    return grams[order[: shortest + best]], best + 1


def _signatures(docs: DataFrame, words: int, percent: int, ngrams: np.ndarray, single: np.ndarray) -> DataFrame:
    usual = np.median(ngrams)
    excess = np.maximum(ngrams - int(usual + 4 * np.sqrt(usual)), 0).astype(np.float32)
    common = np.round(8 * np.log2(single + 1)).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((excess, common))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, matches, prefixes, parities = [], [], [], [], []
            for grams, common in weighted_shingles(batch.column(1), words, shared.value[1]):
                start, level = prefix(grams, common, shared.value[0], percent) if len(grams) else (grams, 0)
                sizes.append(len(grams))
                sets.append(set_id(grams))
                matches.append(level)
                prefixes.append(start)
                parities.append(parity(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(matches, pa.int32()), _lists(prefixes), _lists(parities)],
                ["doc_id", "n_shingles", "node", "matches", "prefix", "parity"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, node long, matches int, prefix array<long>, parity array<long>")


def set_id(grams: np.ndarray) -> int:
    """One number for a whole set of n-grams; equal sets have equal numbers."""
    with np.errstate(over="ignore"):
        total = np.sum(grams * (grams >> np.uint64(7) | np.uint64(1)), dtype=np.uint64) + np.uint64(len(grams))
    return int(np.uint64(total).view(np.int64))


def parity(grams: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` hash buckets, whether it holds an odd number of n-grams.

    Each n-gram that only one of two sets holds flips one bit, so the number of
    different bits is at most the number of such n-grams.
    """
    odd = np.bincount((grams % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) % 2 > 0
    return np.packbits(odd).view(np.uint64)


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, grams) of the documents in ``wanted`` (doc_id), and of a few others.

    A bit table of fixed size tells which documents to read, so no text is moved.
    The fuller it is, the more sets come without need; none is ever missing.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << SIEVE_BITS))
    bits = wanted.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits")).toPandas()
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    sieve[bits["at"].to_numpy(np.int64)] = bits["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(np.unpackbits(sieve.view(np.uint8), bitorder="little").astype(bool))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(shared.value[batch.column(0).to_numpy()]))
            sets = list(shingle_sets(batch.column(1), words))
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), _lists(sets)], ["node", "grams"])

    return docs.select(place.alias("place"), "text").mapInArrow(read, "node long, grams array<long>")


def _similar(tables: Scratch, pairs: DataFrame, texts: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    a = texts.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("parity").alias("parity_a"))
    b = texts.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("parity").alias("parity_b"))
    flipped = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_BITS // 64))
    close = (100 + percent) * flipped <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    pairs = tables.table(pairs.join(a, "a").join(b, "b").filter(close).select("a", "b"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = tables.table(_sets(docs, texts.select("node", "doc_id").join(nodes, "node"), words))
    a = sets.select(F.col("node").alias("a"), F.col("grams").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("grams").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").filter(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-grams have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row for every row of ``docs``: doc_id, n_shingles (the size of its set of
    distinct n-grams) and component_id, the smallest doc_id that it reaches over
    similar pairs.  Texts with fewer than ``words`` words count as one n-gram.
    A null or blank text is similar to nothing and keeps its own doc_id.  A row
    with a null doc_id joins the component of an equal text, or else has none.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Scratch(spark, "near-duplicates") as tables:
        signatures = tables.table(_signatures(docs, words, percent, *frequencies(docs, words)))
        same = F.first(F.struct(F.col("n_shingles").alias("size"), "matches", "prefix", "parity")).alias("same")
        texts = tables.table(signatures.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), same).select("node", "doc_id", "same.*"))
        postings = texts.select("node", "size", "matches", F.posexplode("prefix").alias("place", "gram"))
        held = postings.groupBy("gram").agg(F.count("*").alias("n"), F.min("size").alias("least"), F.max("size").alias("most"), F.min("matches").alias("asked"))
        shared = held.filter((F.col("n") > 2) | ((F.col("n") == 2) & (100 * F.col("least") >= percent * F.col("most")))).select("gram", "asked")
        postings = tables.table(_promising(postings.join(shared, "gram")))
        groups = _components(tables, postings, lambda pairs: _similar(tables, pairs, texts, docs, words, percent), percent)

        named = texts.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        named = named.join(smallest, "component").select("node", "component_id")
        result = signatures.select("doc_id", "n_shingles", "node").join(named, "node", "left")
        alone = F.col("n_shingles") == 0
        result = result.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        return tables.table(result, keep=True)


def _promising(postings: DataFrame) -> DataFrame:
    """The postings of texts that can still be similar to another one.

    ``postings`` are those of n-grams in several prefixes, with ``asked``, the fewest
    matches that a holder asks for.  A similar pair shares as many of them as one of
    the two asks for.  ``before`` is the number of a text's postings ahead of each.
    """
    grams = F.array_sort(F.collect_list(F.struct("place", "gram", "asked"))).alias("grams")
    texts = postings.groupBy("node").agg(F.first("size").alias("size"), F.first("matches").alias("matches"), grams)
    easier = [(F.col("matches") > n) & (F.size(F.filter("grams", lambda g, n=n: g["asked"] <= n)) >= n) for n in range(1, MAX_MATCHES)]
    enough = reduce(Column.__or__, easier, F.size("grams") >= F.col("matches"))
    return texts.filter(enough).select("node", "size", "matches", F.posexplode("grams").alias("before", "g")).select("node", "size", "matches", "before", "g.place", "g.gram")


def _components(tables: Scratch, postings: DataFrame, similar: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """(node, component) of all texts that are similar to another one."""
    groups = postings.sparkSession.createDataFrame([], "node long, component long")
    alike = F.least("size", "other_size") * 100 >= percent * F.greatest("size", "other_size")
    for turn in range(PIVOT_ROUNDS + 1):
        placed = tables.table(postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        by_group = placed.groupBy("gram", "component").agg(F.count("*").alias("n"))
        main = by_group.groupBy("gram").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
        main = main.select("gram", F.col("main.component").alias("main"), (F.col("n") - F.col("main.n")).alias("rest"), "n").filter("rest > 0")
        met, all_postings = main.agg(F.sum(F.col("rest") * F.col("n")), F.sum("n")).first()
        if met is None:
            return groups
        last = turn == PIVOT_ROUNDS or met <= PAIRS_PER_POSTING * all_postings
        if last:
            found = _remaining_pairs(placed.join(main.select("gram", "main"), "gram"), alike, percent)
        else:
            found = _pivot_pairs(placed.join(main.filter(F.col("n") >= LARGE_GROUP).select("gram"), "gram"), turn, alike)
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(tables, tables.table(known.unionByName(similar(found))))
        if last:
            return groups
    return groups


def _pivot_pairs(placed: DataFrame, turn: int, alike: Column) -> DataFrame:
    """Each text with one pivot per shared n-gram, if they are not grouped yet."""
    draw = F.struct(F.xxhash64("node", "gram", F.lit(turn)).alias("draw"), "node", "size", "component")
    pivots = placed.groupBy("gram").agg(F.min(draw).alias("p"))
    pivots = pivots.select("gram", F.col("p.node").alias("other"), F.col("p.size").alias("other_size"), F.col("p.component").alias("other_component"))
    pairs = placed.join(pivots, "gram").filter((F.col("component") != F.col("other_component")) & alike)
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _remaining_pairs(placed: DataFrame, alike: Column, percent: int) -> DataFrame:
    """All pairs between different components that share enough prefix n-grams.

    Of two texts in different components at most one is in the n-gram's main
    component, so each shared n-gram is met once from a text outside of it.  Its
    place in both texts bounds how many they share before and after it.
    """
    outside = placed.filter("component != main")
    in_main = F.col("component") == F.col("main")
    other = {name: F.col(name).alias(f"other_{name}") for name in ("size", "matches", "component", "place", "before")}
    others = placed.select("gram", F.col("node").alias("other"), *other.values(), in_main.alias("in_main"))
    once = F.col("in_main") | (F.col("node") < F.col("other"))
    # Similar sets of sizes x and y share at least percent * (x + y) / (100 + percent) n-grams.
    shared = percent * (F.col("size") + F.col("other_size")) / (100 + percent)
    here = F.least("before", "other_before") + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    pairs = outside.join(others, "gram").filter((F.col("component") != F.col("other_component")) & once & alike & (here >= shared - 0.01))
    ends = [F.struct(F.col(f"{end}").alias("node"), (F.col(size) - F.col(place) - 1).alias("after")) for end, size, place in (("node", "size", "place"), ("other", "other_size", "other_place"))]
    pairs = pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"), F.least("matches", "other_matches").alias("asked"), shared.alias("shared"))
    found = pairs.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b")).agg(
        F.count("*").alias("n"),
        F.min("asked").alias("asked"),
        F.max("shared").alias("shared"),
        F.min(F.least("a.after", "b.after")).alias("after"),
    )
    # Further common n-grams can only come after the last of these.
    return found.filter((F.col("n") >= F.col("asked")) & (F.col("n") + F.col("after") >= F.col("shared") - 0.01)).select("a", "b")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word n-grams, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
