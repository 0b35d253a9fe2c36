"""Drop lines that many documents share, with a levelled store of line hashes.

Documents arrive in batches.  Each batch leaves a sorted run of its line keys with
the number of documents that hold them and the first of these documents.  When a
level holds ``FANOUT`` runs, they are merged into one run of the next level, so a
key is rewritten a logarithmic number of times however many batches come.  Lines
are dropped by joining them with the runs; texts are never part of that join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import Scratch

BATCHES = 4
FANOUT = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and all other characters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_keys(text: Column, min_chars: int) -> Column:
    """Per line the hashes of its key, or null where the key is shorter than ``min_chars``."""
    keys = F.transform(F.split(lower_ascii(text), "\n", -1), lambda line: F.trim(line, F.lit(BLANKS)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b"))))


class LineRuns:
    """Sorted runs of line keys (a, b, n_docs, first_doc), by level."""

    def __init__(self, tables: Scratch):
        self.tables = tables
        self.levels: list[list[DataFrame]] = []

    @staticmethod
    def merged(runs: list[DataFrame]) -> DataFrame:
        """One row per key over all of ``runs``."""
        both = reduce(DataFrame.unionByName, runs)
        return both.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))

    def add(self, lines: DataFrame) -> None:
        """Store a batch of (doc_id, a, b), a row for each distinct key of a document."""
        run = lines.groupBy("a", "b").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
        level = 0
        while True:
            run = self.tables.table(run.sortWithinPartitions("a", "b"))
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FANOUT:
                return
            run, self.levels[level] = self.merged(self.levels[level]), []
            level += 1

    def frequent(self, min_docs: int) -> DataFrame:
        """The keys that at least ``min_docs`` documents hold."""
        return self.merged([run for level in self.levels for run in level]).filter(F.col("n_docs") >= min_docs)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Remove the lines whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without white space at both ends and with A-Z
    lower-cased; keys under ``min_chars`` characters always stay.  With
    ``keep_first`` the document with the smallest doc_id keeps its copy.

    ``docs`` needs ``doc_id`` and ``text`` and keeps all of its columns; a null
    text counts as one empty line.  ``text`` becomes the remaining lines, and
    n_lines and n_dropped are added (or replaced).  Every row counts as a
    document of its own, but rows with one doc_id lose the same keys.  Rows with
    a null doc_id count, and lose no lines.  An empty table stays empty.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    tables = Scratch(docs.sparkSession, "line-runs")
    keys = docs.select("doc_id", F.explode(F.array_distinct(line_keys(F.col("text"), min_chars))).alias("key"))
    lines = tables.table(keys.filter("key is not null").select("doc_id", "key.a", "key.b"), keep=True)
    runs = LineRuns(tables)
    for batch in range(BATCHES):
        runs.add(lines.filter(F.pmod(F.hash("doc_id"), F.lit(BATCHES)) == batch))

    found = lines.join(runs.frequent(min_docs), ["a", "b"])
    if keep_first:
        found = found.filter("doc_id > first_doc")
    gone = tables.table(found.groupBy("doc_id").agg(F.collect_set(F.struct("a", "b")).alias("gone")), keep=True)
    # The row travels as one column, so that its names can't clash with ours.
    rows = docs.select(F.struct("*").alias("row"))
    # The dropped keys grow with the documents, so both sides are shuffled at any size.
    marked = rows.join(gone.withColumnRenamed("doc_id", "of_doc").hint("merge"), F.col("row.doc_id") == F.col("of_doc"), "left")
    split = F.split("row.text", "\n", -1)
    stays = F.transform(line_keys(F.col("row.text"), min_chars), lambda key: key.isNull() | ~F.array_contains("gone", key))
    kept = F.filter(F.arrays_zip(split.alias("line"), stays.alias("stays")), lambda x: x["stays"])
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    n_lines = F.size(split).cast("long")
    n_kept = F.when(F.col("gone").isNull(), n_lines).otherwise(F.size(kept))
    new = F.struct(text.alias("text"), n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_dropped")).alias("new")
    columns = [F.col("new.text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return marked.select("row", new).select(*columns, "new.n_lines", "new.n_dropped")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` after losing each line that at least 10 of them share, as a digest."""
    cleaned = drop_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
