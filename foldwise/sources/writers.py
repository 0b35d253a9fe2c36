"""Writers: guarded table writes, overwrite round trips and CSV exports."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import quote
from foldwise.session import scratch_path


class NullValuesError(RuntimeError):
    """Raised instead of writing a table that holds nulls where none are allowed."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        names = ", ".join(f"{k} ({v})" for k, v in counts.items())
        super().__init__(f"refusing to write: null values in {names}")


def null_counts(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """One row per non-ignored column: its count of nulls (NaN counted as null).

    All columns are counted in a single aggregate pass, then unpivoted.
    """
    ignore = set(ignore)
    exprs = []
    names = []
    for field in df.schema.fields:
        if field.name in ignore:
            continue
        c = F.col(quote(field.name))
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f"n{len(names)}"))
        names.append(field.name)
    if not names:
        spark = df.sparkSession
        return spark.createDataFrame([], "column_name string, null_count bigint")
    wide = df.agg(*exprs)
    stack = ", ".join(f"'{n.replace(chr(39), chr(39) * 2)}', n{i}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (column_name, null_count)")


def checked_write(
    df: DataFrame, path: str, ignore: Iterable[str] = (), fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` (overwrite) only when no non-ignored column holds a null or NaN.

    Returns the offending-column report: empty when the table was written.
    On refusal nothing is written and ``NullValuesError`` names the columns.
    """
    report = null_counts(df, ignore).where(F.col("null_count") > 0)
    bad = {r.column_name: r.null_count for r in report.collect()}
    if bad:
        raise NullValuesError(bad)
    df.write.mode("overwrite").format(fmt).save(path)
    return report


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append the rows of ``df`` whose ``key`` the Parquet table at ``path`` doesn't hold.

    A write is committed as a whole, so repeating it after a failure adds nothing twice.
    """
    spark = df.sparkSession
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti").select(df.columns)
    df.write.mode("append").parquet(path)


def resolve_path(df: DataFrame, path: str) -> str:
    """Absolute paths are used as given; bare names go under the checkpoint folder."""
    if os.path.isabs(path) or "://" in path:
        return path
    return scratch_path(df.sparkSession, path)


def overwrite_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with overwrite (never append) and read it back under its schema."""
    target = resolve_path(df, path)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def write_headed_csv(df: DataFrame, path: str) -> str:
    """Write a folder of headed CSV parts with overwrite; doubles keep full round-trip precision."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path
