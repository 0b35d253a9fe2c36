"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units give way to typed placeholders.
Documents and benchmark items that share enough windows of template words are
matches, if the values in the placeholders are consistent: one value of the item
must stand for one value of the document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.words import mix, ngram_hashes, words

WINDOW = 8
LEAST_LITERALS = 4
SIEVE_BITS = 24
MOST_DRIFT = 4
UNITS = "mm cm m km in ft yd mi mile miles metre metres meter meters inch inches foot feet g kg lb lbs oz gram grams pound pounds ton tons l ml litre litres liter liters s sec ms min h hr second seconds minute minutes hour hours day days week weeks month months year years usd eur dollar dollars euro euros cent cents percent"

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SOLID = _DIGIT.copy()
_SOLID[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?:\n")] = True
_SPLITS_NAMES = np.zeros(256, bool)
_SPLITS_NAMES[list(b",;()")] = True
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))


def _word_bytes(data: np.ndarray) -> np.ndarray:
    """Letters and digits, and the points and commas inside of numbers."""
    solid = _SOLID[data]
    if len(data) > 2:
        inner = ((data[1:-1] == 44) | (data[1:-1] == 46)) & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
        solid[1:-1] |= inner
    return solid


_UNIT_HASHES = np.sort(np.concatenate([part.hashes for part in words(pa.array([UNITS]), _word_bytes)]))


def templates(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the template words and, in the same places, the words they stand for.

    A number has only digits.  A unit is a known word after a number.  A name is
    a run of capitalised words of two letters or more inside of a sentence; it
    has one place, however many words it has.
    """
    for part in words(texts, _word_bytes):
        template, values, bounds = part.hashes.copy(), part.hashes, part.bounds
        if len(template):
            first = part.data[part.starts]
            digits = np.concatenate([[0], np.cumsum(~_SOLID[part.data] | _DIGIT[part.data])])
            number = digits[part.ends] - digits[part.starts] == part.ends - part.starts
            opens = np.ones(len(template), bool)
            breaks = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[part.data])])
            opens[1:] = breaks[part.starts[1:]] > breaks[part.ends[:-1]]
            opens[part.bounds[:-1][part.bounds[:-1] < len(template)]] = True
            name = (first >= 65) & (first <= 90) & ~opens & (part.ends - part.starts > 1)
            unit = np.isin(part.hashes, _UNIT_HASHES)
            unit[1:] &= number[:-1]
            unit[0] = False
            template[name], template[unit], template[number] = NAME, UNIT, NUMBER
            splits = np.concatenate([[0], np.cumsum(_SPLITS_NAMES[part.data])])
            begins = np.ones(len(template), bool)
            begins[1:] = ~(name[1:] & name[:-1]) | (splits[part.starts[1:]] > splits[part.ends[:-1]])
            at = np.arange(len(template))
            in_run = at - np.maximum.accumulate(np.where(begins, at, 0))
            values = np.add.reduceat(np.where(name, mix(values + in_run.astype(np.uint64)), values), np.flatnonzero(begins))
            template, bounds = template[begins], np.concatenate([[0], np.cumsum(begins)])[bounds]
        for i in range(len(part)):
            own = slice(bounds[i], bounds[i + 1])
            yield template[own], values[own]


def _windows(table: DataFrame, key: str, sieve: np.ndarray | None = None) -> DataFrame:
    """(key, at, hash, slots) for the template windows of each text that ``sieve`` lets through."""
    shared = None if sieve is None else table.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if shared is None else np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            rows, places, hashes, slots = [], [], [], []
            for row, (template, values) in enumerate(templates(batch.column(1))):
                found = ngram_hashes(template, WINDOW)
                typed = np.concatenate([[0], np.cumsum(template <= UNIT)])
                at = np.flatnonzero((typed[WINDOW:] - typed[:-WINDOW])[: len(found)] <= WINDOW - LEAST_LITERALS) if len(found) else np.zeros(0, np.int64)
                if wanted is not None:
                    at = at[wanted[found[at] >> np.uint64(64 - SIEVE_BITS)]]
                rows.append(np.full(len(at), row))
                places.append(at)
                hashes.append(found[at].view(np.int64))
                slots += [values[i : i + WINDOW][template[i : i + WINDOW] <= UNIT].view(np.int64) for i in at]
            if slots:
                keys = batch.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([keys, pa.array(np.concatenate(places)), pa.array(np.concatenate(hashes)), pa.array(slots, pa.list_(pa.int64()))], [key, "at", "hash", "slots"])

    return table.select(F.col(key).cast("long"), "text").mapInArrow(read, f"{key} long, at long, hash long, slots array<long>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents that hold at least ``least_share`` of a benchmark item's windows.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns doc_id, item_id, share (of the
    item's windows) and n_changed (placeholders with another value than in the
    item), once per pair with its best match.  Null and empty texts match nothing,
    and neither do items of fewer than ``WINDOW`` words, which chance could
    repeat.  Rows without an id are left out; repeated rows count once.  Words
    may be added or left out between windows, up to ``MOST_DRIFT`` in all.
    """
    items = _windows(benchmark.dropna(subset=["item_id"]).dropDuplicates(["item_id", "text"]), "item_id")
    places = items.select(F.shiftrightunsigned("hash", 64 - SIEVE_BITS).alias("place")).distinct().toPandas()["place"]
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[places.to_numpy(np.int64)] = True

    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("n_windows"))
    items = items.withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
    met = _windows(docs.dropna(subset=["doc_id"]), "doc_id", sieve).join(items, "hash")
    values = F.arrays_zip("item_slots", "slots")
    lined_up = met.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values")
    )
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item_slots"])))
    changed = F.size(F.filter("values", lambda v: v["item_slots"] != v["slots"]))
    # Every run of up to MOST_DRIFT + 1 neighbouring shifts is tried, so a chance match beside the right one does no harm.
    runs = [F.struct((F.col("shift") - k).alias("first"), F.lit(width).alias("width")) for width in range(MOST_DRIFT + 1) for k in range(width + 1)]
    joined = lined_up.filter(consistent).withColumn("run", F.explode(F.array(*runs))).groupBy("doc_id", "item_id", "run").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"), F.array_distinct(F.flatten(F.collect_list("values"))).alias("values")
    )
    best = joined.filter(consistent).groupBy("doc_id", "item_id").agg(F.max(F.struct("n", (-changed).alias("same"))).alias("best"))
    share = F.col("best.n") / F.col("n_windows")
    return best.join(sizes, "item_id").filter(share >= least_share).select("doc_id", "item_id", share.alias("share"), (-F.col("best.same")).alias("n_changed"))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
