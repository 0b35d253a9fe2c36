"""Repeatable holdouts and folds.

Membership comes from ``uniform_hash(seed, key)``, so it depends only on
the seed and the key: reruns, repartitioning and row order never change
it.  Ranks are computed with ``hash_rank_within``, which spreads even a
class holding most rows over many tasks.  Share thresholds are computed in
decimal arithmetic, so 0.33 x 300 is exactly 99.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.random import uniform_hash
from foldwise.operators.rank import hash_rank_within

DEFAULT_SEED = 1


def _share(f: float) -> Column:
    return F.lit(Decimal(str(f)))


def stratified_holdout(
    df: DataFrame, key: str, label: str, share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_test``: exactly floor(share x n + 0.5) rows of each label class."""
    ranked = hash_rank_within(df.withColumn("_u", uniform_hash(seed, F.col(key))), [label], "_u", key, "_r")
    cut = F.floor(_share(share) * F.col("_group_n") + F.lit(Decimal("0.5")))
    return ranked.withColumn("is_test", F.col("_r") <= cut).drop("_u", "_r", "_group_n")


def random_holdout(
    df: DataFrame, key: str, share: float = 0.33, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_test``: exactly ceil(share x n) rows, chosen without stratification."""
    ranked = hash_rank_within(df.withColumn("_u", uniform_hash(seed, F.col(key))), [], "_u", key, "_r")
    cut = F.ceil(_share(share) * F.col("_group_n"))
    return ranked.withColumn("is_test", F.col("_r") <= cut).drop("_u", "_r", "_group_n")


def stratified_folds(
    df: DataFrame, key: str, label: str, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each class, fold sizes differ by at most one."""
    ranked = hash_rank_within(df.withColumn("_u", uniform_hash(seed, F.col(key))), [label], "_u", key, "_r")
    return ranked.withColumn("fold", ((F.col("_r") - 1) % k).cast("int")).drop(
        "_u", "_r", "_group_n"
    )


def group_folds(
    groups: DataFrame, group_col: str, k: int = 26, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(group, fold) for distinct groups; k is reduced to the number of groups when larger."""
    distinct = groups.select(group_col).where(F.col(group_col).isNotNull()).distinct()
    ranked = hash_rank_within(
        distinct.withColumn("_u", uniform_hash(seed, F.col(group_col))), [], "_u", group_col, "_r"
    )
    kk = F.least(F.lit(k), F.col("_group_n"))
    return ranked.select(group_col, ((F.col("_r") - 1) % kk).cast("int").alias("fold"))


def group_holdout(
    groups: DataFrame, group_col: str, share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(group, is_test) for distinct groups: exactly ceil(share x groups) held out."""
    distinct = groups.select(group_col).where(F.col(group_col).isNotNull()).distinct()
    return random_holdout(distinct, group_col, share, seed)


def keep_groups(df: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Rows of ``df`` whose group is in ``groups`` (a semi join; rows unchanged)."""
    return df.join(groups.select(group_col).distinct(), group_col, "left_semi")


def fold_complement(df: DataFrame, fold_col: str, fold: int) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows) for one fold."""
    return df.where(F.col(fold_col) != fold), df.where(F.col(fold_col) == fold)


def class_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Add n / (classes x class count) per row, so each class's weights sum to n / classes."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_c"))
    # One row per class: a tiny table, broadcast to the rows.
    w = counts.crossJoin(totals).select(
        label, (F.col("_n") / (F.col("_c") * F.col("_nc"))).alias(weight_col)
    )
    return df.join(F.broadcast(w), label)


