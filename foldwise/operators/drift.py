"""How far the columns of two tables lie apart.

All columns are compared at once: the rows become (feature, value) pairs, equal values
are counted before any shuffle, and cumulative shares are prefix sums over range
partitions.  So neither the number of columns nor a column with a distinct value in
every row asks for a task of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.encode import clean_double, to_long
from foldwise.operators.profile import numeric_columns, string_columns
from foldwise.operators.rank import bucket_count
from foldwise.session import Scratch

SIDES = ("train", "test")


def _levels(tables: Scratch, sides: list[DataFrame], columns: list[str]) -> DataFrame:
    """(feature, value, train, test): how often each value occurs in either table."""
    long = [to_long(df, [], columns, "feature", "value").select("feature", "value", *(F.lit(int(i == k)).alias(side) for i, side in enumerate(SIDES))) for k, df in enumerate(sides)]
    return tables.table(reduce(DataFrame.unionByName, long).groupBy("feature", "value").agg(*(F.sum(side).alias(side) for side in SIDES)), keep=True)


def _totals(levels: DataFrame) -> DataFrame:
    """Per feature the non-null values of either table, and how the shares of nulls differ.  One row per column."""
    known = [F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0)).alias(f"n_{side}") for side in SIDES]
    null_share = [F.try_divide(F.sum(side) - F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0)), F.sum(side)) for side in SIDES]
    return levels.groupBy("feature").agg(*known, (null_share[1] - null_share[0]).alias("null_gap"))


def _cumulated(tables: Scratch, levels: DataFrame) -> DataFrame:
    """Non-null ``levels`` with train and test as counts of all values up to this one."""
    ordered = levels.filter("value is not null").repartitionByRange(bucket_count(levels), "feature", "value")
    ordered = tables.table(ordered.withColumn("part", F.spark_partition_id()), keep=True)
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ordered.groupBy("feature", "part").agg(*(F.sum(side).alias(side) for side in SIDES))
    offsets = sums.select("feature", "part", *(F.coalesce(F.sum(side).over(before), F.lit(0)).alias(f"{side}_before") for side in SIDES))
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    here = ordered.select("feature", "part", "value", *(F.sum(side).over(so_far).alias(side) for side in SIDES))
    return here.join(offsets, ["feature", "part"]).select("feature", "value", *((F.col(side) + F.col(f"{side}_before")).alias(side) for side in SIDES))


def column_drift(train: DataFrame, test: DataFrame, exclude: tuple[str, ...] = ("id", "target")) -> DataFrame:
    """Compare the columns that ``train`` and ``test`` share: feature, null_gap, drift and unseen.

    null_gap is the share of nulls in ``test`` less that in ``train``; NaN counts as null.
    drift compares the other values and lies between 0 and 1.  For numbers it is the
    largest gap between the shares of values up to any x, and for text half the sum of
    all differences between the shares of a value.  unseen is the share of test values
    that ``train`` lacks, and null for numbers.  Both are null where a table has no value;
    an empty table has no share of nulls either.  Swapped tables have the same drift.
    """
    tables = Scratch(train.sparkSession, "column-drift")
    shared = [name for name in train.columns if name in test.columns and name not in exclude]
    numbers = [name for name in numeric_columns(train) if name in shared]
    texts = [name for name in string_columns(train) if name in shared]
    gap = F.abs(F.try_divide("train", "n_train") - F.try_divide("test", "n_test"))
    found = []
    if numbers:
        levels = _levels(tables, [df.select(*(clean_double(df, name).alias(name) for name in numbers)) for df in (train, test)], numbers)
        totals = _totals(levels)
        drift = _cumulated(tables, levels).join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("drift"))
        found.append(totals.join(drift, "feature", "left").select("feature", "null_gap", "drift", F.lit(None).cast("double").alias("unseen")))
    if texts:
        levels = _levels(tables, [df.select(*texts) for df in (train, test)], texts)
        totals = _totals(levels)
        new = F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0))
        shares = levels.filter("value is not null").join(F.broadcast(totals), "feature").groupBy("feature").agg((F.sum(gap) / 2).alias("drift"), new.alias("new"))
        unseen = F.when(F.col("n_train") > 0, F.try_divide("new", "n_test")).alias("unseen")
        found.append(totals.join(shares, "feature", "left").select("feature", "null_gap", "drift", unseen))
    return reduce(DataFrame.unionByName, found)
