"""From raw documents to packed training sequences.

Each stage takes what the one before kept.  ``run`` writes every stage's result to the
session's shared checkpoint folder, so a lost executor never costs more than one stage.

Documents are known by their doc_id: rows without one go in the first stage, and rows
that share one stay or go together.  Null and blank texts go there too.  Further columns
pass through all stages but the last, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.decontamination import benchmark_leaks
from foldwise.llm.line_runs import drop_shared_lines
from foldwise.llm.near_duplicates import near_duplicates
from foldwise.llm.packing import pack_documents
from foldwise.llm.quality import judge
from foldwise.session import Scratch


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    good = judge(docs).filter("kept").select("doc_id").distinct()
    return docs.join(good.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of each line that 10 documents share; documents left without text go."""
    # The row travels as one column, so that its names can't clash with those of the counts.
    cleaned = drop_shared_lines(docs.select("doc_id", "text", F.struct("*").alias("row")), min_docs=10, keep_first=True)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text", F.lit(" \t\n\x0b\x0c\r")) == "")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.filter(~emptied).select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest doc_id."""
    first = near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut all remaining text into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``: pieces of token sequences."""
    tables = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.table(stage(spark, docs, sf_dir), keep=True)
    return docs
