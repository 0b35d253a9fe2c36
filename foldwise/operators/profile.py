"""Column profiling: types, nulls, ranges, constant columns and frequent levels.

Every profile is one aggregate pass over all columns (a single wide row of
statistics, bounded by the column count), never one job per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import quote

META_COLUMNS = ("id", "target")
TRACKED_LEVELS = 10_000


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    exclude = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    exclude = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    ]


def column_kinds(df: DataFrame) -> DataFrame:
    """(column_name, kind) with kind 'number' or 'string', from the schema alone."""
    rows = [
        (f.name, "number" if is_numeric(f.dataType) else "string")
        for f in df.schema.fields
    ]
    return df.sparkSession.createDataFrame(rows, "column_name string, kind string")


def missing(df: DataFrame, name: str):
    """NULL test for a column, counting NaN as missing for floating columns."""
    c = F.col(quote(name))
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null_count (NaN included), has_nulls, and the table's shape."""
    cols = df.columns
    exprs = [F.count_if(missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *exprs)
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
    ).alias("e")
    return wide.select("_rows", entries).select(
        "e.column_name",
        F.col("e.null_count").cast("bigint").alias("null_count"),
        (F.col("e.null_count") > 0).alias("has_nulls"),
        F.col("_rows").cast("bigint").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
    )


def numeric_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smallest and largest value over all the given columns; NULL and NaN skipped."""
    vals = [
        F.when(~missing(df, c), F.col(quote(c)).cast("double")) for c in columns
    ]
    lo = F.least(*vals) if len(vals) > 1 else vals[0]
    hi = F.greatest(*vals) if len(vals) > 1 else vals[0]
    return df.agg(F.min(lo).alias("min_value"), F.max(hi).alias("max_value"))


def constant_columns(df: DataFrame, exclude: Iterable[str] = META_COLUMNS) -> list[str]:
    """Columns with exactly one distinct value, NULL and NaN counting as one value.

    An all-null column is constant; a constant column that also holds nulls
    is not.  Numeric columns (as double) and text columns are each unpivoted
    and reduced to min, max and counts per column name, so no per-column
    distinct shuffle is needed and the plan does not grow with the width.
    """
    exclude = set(exclude)
    cols = [c for c in df.columns if c not in exclude]
    numeric = [c for c in cols if is_numeric(df.schema[c].dataType)]
    text = [c for c in cols if c not in set(numeric)]
    stats = {}
    for group, cast in ((numeric, "double"), (text, "string")):
        if not group:
            continue
        cleaned = df.select(
            *[F.when(~missing(df, c), F.col(quote(c)).cast(cast)).alias(c) for c in group]
        )
        long = cleaned.unpivot([], group, "column_name", "value")
        agg = long.groupBy("column_name").agg(
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            F.count_if(F.col("value").isNull()).alias("na"),
            F.count("value").alias("ok"),
        )
        stats.update({r.column_name: r for r in agg.collect()})
    out = []
    for c in cols:
        r = stats[c]
        if r.ok == 0 and r.na > 0:
            out.append(c)
        elif r.ok > 0 and r.na == 0 and r.lo == r.hi:
            out.append(c)
    return out


def top_levels(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The k most frequent non-null values of ``column``: rank, level and approx_count.

    A sketch of fixed size counts them, however many distinct values there are.  With
    ``TRACKED_LEVELS`` entries its counts are off by less than a thousandth of all rows.
    """
    found = df.where(F.col(quote(column)).isNotNull()).agg(F.expr(f"approx_top_k({quote(column)}, {TRACKED_LEVELS // 10}, {TRACKED_LEVELS})").alias("top"))
    levels = found.select(F.explode("top").alias("top")).select(F.col("top.item").alias("level"), F.col("top.count").alias("approx_count"))
    # At most a tenth of the sketch's entries reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("approx_count"), "level"))
    return levels.select(rank.alias("rank"), "level", "approx_count").where(F.col("rank") <= k)
