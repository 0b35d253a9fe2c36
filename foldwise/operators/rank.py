"""Distributed ranking without a single-task window.

A window with no PARTITION BY (or one partitioned by a low-cardinality
label) sends every row to one task.  These helpers rank in parallel:

* ``global_position`` range-partitions by the sort key, numbers the rows of each
  partition and writes them.  Totals and rows are both read from that table, so
  they agree on the partitions whatever bounds the range partitioning sampled.
* ``hash_rank_within`` ranks rows of each group by a uniform hash in [0, 1).
  Rows are bucketed by the leading part of the hash, so a group holding a
  third of all rows is still spread over many buckets; bucket totals
  (groups x buckets rows) give the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.session import Scratch


def bucket_count(df: DataFrame) -> int:
    """As many buckets as the session's shuffles have partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_position(df: DataFrame, order_cols: Sequence[str], out_col: str = "i") -> DataFrame:
    """Add ``out_col``, the 0-based position of each row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely for the result to be
    repeatable; ties would otherwise be numbered arbitrarily.
    """
    ordered = df.repartitionByRange(bucket_count(df), *order_cols).sortWithinPartitions(*order_cols)
    # The id holds the partition in its upper 31 bits and the row's place there in the lower 33.
    numbered = ordered.withColumn("_id", F.monotonically_increasing_id())
    numbered = Scratch(df.sparkSession, "positions").table(numbered, keep=True)
    part = F.shiftright("_id", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy(part).agg(F.count("*").alias("_n"))
    offsets = offsets.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.col("_id").bitwiseAND((1 << 33) - 1)
    # One row per partition, so the offsets are small at any size.
    placed = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return placed.withColumn(out_col, place.cast("bigint")).drop("_id", "_part", "_offset")


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equality of ``columns`` where a null equals a null."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[f"_of_{c}"]) for c in columns])


def hash_rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    u_col: str,
    key_col: str,
    out_col: str = "rank",
) -> DataFrame:
    """Add ``out_col``, the 1-based rank of each row within its group by (u, key).

    ``u_col`` holds a uniform value in [0, 1) (see ``uniform_hash``); ``key_col``
    breaks ties.  Also adds ``_group_n``, the group's row count.  Rows with a null
    in ``group_cols`` are a group too.
    """
    buckets = bucket_count(df)
    keys = [*group_cols, "_bucket"]
    b = F.least(F.floor(F.col(u_col) * buckets), F.lit(buckets - 1)).cast("int")
    with_bucket = df.withColumn("_bucket", b)
    in_bucket = Window.partitionBy(*keys).orderBy(u_col, key_col)
    local = with_bucket.withColumn("_local", F.row_number().over(in_bucket))
    counts = with_bucket.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bn"))
    by_group = Window.partitionBy(*group_cols)
    before = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_of_{c}") for c in keys],
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bn").over(by_group).alias("_group_n"),
    )
    # groups x buckets rows: small next to the data; AQE picks the join strategy.
    return (
        local.join(offsets, _same(local, offsets, keys))
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset", *[f"_of_{c}" for c in keys])
    )


def position_within(
    df: DataFrame, group_col: str, order_cols: Sequence[str], out_col: str = "i"
) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order.

    A global position over (group, order) minus the group's first position;
    the group starts table has one row per group.
    """
    positioned = global_position(df, [group_col, *order_cols], "_gpos")
    starts = positioned.groupBy(F.col(group_col).alias(f"_of_{group_col}")).agg(F.min("_gpos").alias("_gstart"))
    return (
        positioned.join(starts, _same(positioned, starts, [group_col]))
        .withColumn(out_col, (F.col("_gpos") - F.col("_gstart")).cast("bigint"))
        .drop("_gpos", "_gstart", f"_of_{group_col}")
    )
