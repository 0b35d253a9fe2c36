"""Ranked search over texts with an index in strata of equally long documents.

How much a term adds to a document's score depends on its occurrences tf there and on
the normaliser m of the document's length.  The index groups documents by m.  Within such
a stratum, the postings of a term are grouped by tf, the largest first.  So its impact is
worked out once per tf, and the first group tells the most that the term can add there.
The sum of these bounds orders the visits, and strata that can't reach an item's best
documents any more are passed over.

Strata are cut into blocks of ``BLOCK_DOCS`` documents, built where the documents are
read.  Neither a common length nor a common term makes a row of the index large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.words import words
from foldwise.session import Scratch

BLOCK_DOCS = 256
SEGMENT_TERMS = 1 << 21
#: Rows of the index that are read at once; each can have some hundred kilobytes.
GROUP_ROWS = 64
#: Distinct terms over the items that are searched for in one pass.  Items are never split.
ITEM_TERMS = 1 << 14
PENDING = 1 << 16
MERGES = 64

_ALPHANUMERIC = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
INDEX = "m long, docs array<long>, terms array<long>, groups_to array<int>, tfs array<int>, docs_to array<int>, places array<short>"


def _terms(texts: pa.Array) -> Iterator:
    """The terms of each text: runs of letters and digits, where all but ASCII counts as letters."""
    return words(texts, lambda data: _ALPHANUMERIC[data])


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def segment(terms: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray, m: np.ndarray) -> pa.RecordBatch:
    """Index rows for some documents with ``lengths`` of ``terms`` each."""
    order = np.lexsort((doc_ids, m))
    order = order[lengths[order] > 0]
    sorted_m = m[order]
    in_stratum = np.arange(len(order)) - np.searchsorted(sorted_m, sorted_m)
    first = np.flatnonzero(in_stratum % BLOCK_DOCS == 0)
    block = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
    place = np.zeros(len(lengths), np.int64)
    place[order] = np.arange(len(order))

    distinct, number = np.unique(terms.view(np.int64), return_inverse=True)
    postings, tf = np.unique(np.repeat(place, lengths) * len(distinct) + number, return_counts=True)
    doc, term = np.divmod(postings, max(len(distinct), 1))
    at = block[doc] * len(distinct) + term
    by_term = np.lexsort((-tf, at))
    doc, term, tf, at = doc[by_term], term[by_term], tf[by_term], at[by_term]
    of_block = np.searchsorted(block[doc], np.arange(len(first) + 1))

    new_term = np.diff(at, prepend=-1) != 0
    groups = np.flatnonzero(new_term | (np.diff(tf, prepend=-1) != 0))
    of_group = np.searchsorted(groups, of_block)
    own_terms = np.flatnonzero(new_term[groups])
    of_term = np.searchsorted(own_terms, of_group)
    docs_to = np.append(groups[1:], len(doc)) - np.repeat(of_block[:-1], np.diff(of_group))
    groups_to = np.append(own_terms[1:], len(groups)) - np.repeat(of_group[:-1], np.diff(of_term))
    columns = [
        pa.array(sorted_m[first], pa.int64()),
        _lists(doc_ids[order], np.append(first, len(order)), pa.int64()),
        _lists(distinct[term[groups[own_terms]]], of_term, pa.int64()),
        _lists(groups_to, of_term, pa.int32()),
        _lists(tf[groups], of_group, pa.int32()),
        _lists(docs_to, of_group, pa.int32()),
        _lists(doc - first[block[doc]], of_block, pa.int16()),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in INDEX.split(", ")])


@dataclass
class Index:
    """The rows of an index, and how many documents with a term it has."""

    rows: DataFrame
    n_docs: int


def build_index(tables: Scratch, docs: DataFrame) -> Index:
    """Index the whole texts of ``docs`` (doc_id, text).  Rows with a null doc_id are left out."""
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.concatenate([np.zeros(1, np.int64), *(np.diff(part.bounds) for part in _terms(batch.column(0)))])
            yield pa.RecordBatch.from_pydict({"docs": [np.count_nonzero(lengths)], "terms": [lengths.sum()]})

    n_docs, n_terms = docs.select("text").mapInArrow(measure, "docs long, terms long").agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for part in _terms(batch.column(1)):
                lengths = np.diff(part.bounds)
                held.append((part.hashes, lengths, doc_ids[part.first : part.first + len(part)], 75 + 25 * lengths * n_docs // max(n_terms, 1)))
                if sum(len(x[0]) for x in held) >= SEGMENT_TERMS:
                    yield segment(*map(np.concatenate, zip(*held)))
                    held = []
        if held:
            yield segment(*map(np.concatenate, zip(*held)))

    return Index(tables.table(docs.mapInArrow(index, INDEX), group_rows=GROUP_ROWS), n_docs)


class Items:
    """The terms of some items: ``pairs`` of an item and a term, each with the term's occurrences in the item."""

    def __init__(self, keys: np.ndarray, terms: np.ndarray, times: np.ndarray):
        self.keys, self.item = np.unique(keys, return_inverse=True)
        self.terms, self.term = np.unique(terms, return_inverse=True)
        self.times = times

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Where each item term stands among the sorted ``terms`` of a stratum, or -1."""
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        return np.where(terms[at] == self.terms, at, -1)


def _rows(batch: pa.RecordBatch) -> list[list[np.ndarray]]:
    """The lists of each row, for all columns."""
    columns = [(column.offsets.to_numpy(), column.values.to_numpy()) for column in batch.columns]
    return [[values[bounds[i] : bounds[i + 1]] for bounds, values in columns] for i in range(len(batch))]


def document_counts(index: Index, items: Items) -> np.ndarray:
    """In how many documents each term of ``items`` occurs."""
    shared = index.rows.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.terms), np.int64)
        for batch in batches:
            for terms, groups_to, docs_to in _rows(batch):
                at = shared.value.places(terms)
                total[at >= 0] += np.diff(docs_to[groups_to - 1], prepend=0)[at[at >= 0]]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": found, "n": total[found]})

    found = index.rows.select("terms", "groups_to", "docs_to").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(items.terms), np.int64)
    total[found["term"]] = found["n"]
    return total


class Best:
    """The ``k`` best documents of each item so far, equal scores by doc_id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.rows, self.pending = k, [np.zeros((3, 0), np.int64)], 0
        #: The score that a document needs to be among them.
        self.needed = np.ones(n_items, np.int64)

    def add(self, item: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        self.rows.append(np.stack([item, doc_id, score]))
        self.pending += len(item)
        if self.pending >= PENDING:
            self.settle()

    def settle(self) -> np.ndarray:
        """Rows of item, doc_id and score."""
        item, doc_id, score = rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort((doc_id, -score, item))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, rank == self.k - 1]
        self.needed[last[0]] = last[2]
        self.rows, self.pending = [rows[:, rank < self.k]], 0
        return self.rows[0]


def _visit(stratum: list[np.ndarray], impacts: np.ndarray, at: np.ndarray, items: Items, weight: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, doc_id, score) for the ``wanted`` items and all documents of the stratum that hold one of their terms."""
    docs, _, groups_to, tfs, docs_to, places = stratum
    ends = docs_to[groups_to - 1].astype(np.int64)
    starts = np.append(0, ends[:-1])
    pairs = np.flatnonzero(wanted[items.item] & (at[items.term] >= 0))
    term = at[items.term[pairs]]
    n = ends[term] - starts[term]
    posting = np.repeat(starts[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
    impact = np.repeat(impacts[tfs], np.diff(docs_to, prepend=0))
    scores = np.zeros(len(wanted) * len(docs), np.int64)
    np.add.at(scores, np.repeat(items.item[pairs] * len(docs), n) + places[posting], np.repeat(weight[pairs], n) * impact[posting])
    found = np.flatnonzero(scores)
    item, place = np.divmod(found, len(docs))
    return item, docs[place], scores[found]


def _search(index: Index, items: Items, k: int) -> DataFrame:
    """(key, doc_id, score): each task's ``k`` best documents for every item."""
    df = document_counts(index, items)
    weight = np.floor(1000 * np.log((2 * index.n_docs + 2) / (2 * df + 1))).astype(np.int64)[items.term] * items.times
    shared = index.rows.sparkSession.sparkContext.broadcast((items, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = shared.value
        best = Best(len(items.keys), k)
        for batch in batches:
            strata, visits = _rows(batch.select(batch.schema.names[1:])), []
            for m, stratum in zip(batch.column(0).to_pylist(), strata):
                _, terms, groups_to, tfs, _, _ = stratum
                tf = np.arange(tfs.max() + 1, dtype=np.int64)
                impacts = 1_000_000_000 * tf // (1000 * tf + 12 * m)
                at = items.places(terms)
                most = np.where(at >= 0, impacts[tfs[np.append(0, groups_to[:-1])]][at], 0)
                bounds = np.zeros(len(items.keys), np.int64)
                np.add.at(bounds, items.item, weight * most[items.term])
                visits.append((bounds, stratum, impacts, at))
            for bounds, stratum, impacts, at in sorted(visits, key=lambda visit: -visit[0].sum()):
                wanted = bounds >= best.needed
                if wanted.any():
                    item, doc_id, score = _visit(stratum, impacts, at, items, weight, wanted)
                    good = score >= best.needed[item]
                    best.add(item[good], doc_id[good], score[good])
        item, doc_id, score = best.settle()
        yield pa.RecordBatch.from_pydict({"key": items.keys[item], "doc_id": doc_id, "score": score})

    return index.rows.mapInArrow(search, "key long, doc_id long, score long")


def _first(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that fit each text of ``items`` (item_id, text) best.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 and with equal scores
    by ascending doc_id.  A null text has no terms, and an item without known terms no
    rows.  Rows of ``docs`` count as documents of their own, also where they repeat; those
    with a null doc_id are left out.  Items that are equal in both columns count once; other
    items with a common or null item_id are ranked apart.  Other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for part in _terms(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"key": keys[part.first + part.owners()], "term": part.hashes.view(np.int64)})

    with Scratch(docs.sparkSession, "ranked-search") as tables:
        items = tables.table(items.select("item_id", "text").distinct().withColumn("key", F.monotonically_increasing_id()))
        terms = items.select("key", "text").mapInArrow(read, "key long, term long").groupBy("key", "term").agg(F.count("*").alias("times"))
        terms = tables.table(terms)
        passes = -(-terms.count() // ITEM_TERMS)
        index = build_index(tables, docs)
        found = docs.sparkSession.createDataFrame([], "key long, doc_id long, score long")
        for turn in range(passes):
            some = terms.filter(F.pmod(F.xxhash64("key"), F.lit(passes)) == turn).toPandas()
            if len(some):
                found = found.unionByName(_search(index, Items(*(some[name].to_numpy() for name in ("key", "term", "times"))), k))
        merged = _first(found.withColumn("merge", F.spark_partition_id() % MERGES), k, "key", "merge")
        result = _first(merged.drop("rank", "merge"), k, "key").join(items.select("key", "item_id"), "key")
        return tables.table(result.select("item_id", "rank", "doc_id", "score"), keep=True)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 ``documents`` that fit each ``benchmark`` item best."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search(docs, items)
