"""Evaluation metrics as grouped aggregates over (label, probability) rows.

All metrics are computed per group (member model, fold, ...) in one pass
where possible.  The exact ROC AUC needs, for each score, the number of
negatives with a lower score: a prefix sum.  It is computed over the
distinct scores of each group with buckets, so no group's scores have to
sit in one task, and only bucket totals (groups x buckets rows) are shared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import clip_probability
from foldwise.operators.rank import bucket_count

# Bins of the bounded-memory AUC approximation, each with about as many rows.
APPROX_AUC_BINS = 1000


def predicted_class(p: Column, threshold: float = 0.5) -> Column:
    return (p > F.lit(threshold)).cast("int")


def binary_metric_aggs(label: str = "label", p: str = "p") -> list[Column]:
    """acc, acc_1s, acc_0s, ll and avg_p plus the row count, as aggregate columns."""
    y, q = F.col(label), F.col(p)
    hit = (predicted_class(q) == y).cast("double")
    qc = clip_probability(q)
    nll = F.when(y == 1, -F.log(qc)).otherwise(-F.log(F.lit(1.0) - qc))
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(hit).alias("acc"),
        F.avg(F.when(y == 1, hit)).alias("acc_1s"),
        F.avg(F.when(y == 0, hit)).alias("acc_0s"),
        F.avg(nll).alias("ll"),
        F.avg(q).alias("avg_p"),
    ]


def exact_auc(
    scores: DataFrame, group_cols: Sequence[str], label: str = "label", p: str = "p"
) -> DataFrame:
    """Exact ROC AUC per group, ties counting half; NULL when a class is absent."""
    g = list(group_cols)
    per_score = (
        scores.where(F.col(p).isNotNull())
        .groupBy(*g, F.col(p).alias("_p"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) == 0).alias("_neg"),
        )
    )
    # Bounds from the scores themselves: each bucket gets about as many distinct ones.
    buckets = bucket_count(scores)
    cuts = per_score.agg(F.percentile_approx("_p", [i / buckets for i in range(1, buckets)] or [0.5], 10 * buckets)).first()[0]
    splits = [float("-inf"), *sorted({float(c) for c in cuts or [0.5]}), float("inf")]
    per_score = Bucketizer(splits=splits, inputCol="_p", outputCol="_b").transform(per_score.withColumn("_p", F.col("_p").cast("double")))
    in_bucket = Window.partitionBy(*g, "_b").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    local = per_score.withColumn("_below", F.coalesce(F.sum("_neg").over(in_bucket), F.lit(0)))
    totals = per_score.groupBy(*g, "_b").agg(F.sum("_neg").alias("_bneg"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_bneg").over(
                Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*g, "_b", "_off")
    joined = local.join(offsets, [*g, "_b"])
    wins = F.col("_pos") * (F.col("_off") + F.col("_below") + F.col("_neg") * 0.5)
    agg = joined.groupBy(*g).agg(
        F.sum(wins).alias("_w"), F.sum("_pos").alias("_n1"), F.sum("_neg").alias("_n0")
    )
    denom = F.col("_n1") * F.col("_n0")
    return agg.select(
        *g,
        F.when(denom > 0, F.col("_w") / denom.cast("double")).alias("roc_auc"),
    )


def approx_auc(
    scores: DataFrame,
    group_cols: Sequence[str],
    label: str = "label",
    p: str = "p",
    bins: int = APPROX_AUC_BINS,
) -> DataFrame:
    """ROC AUC per group from a histogram of its scores.

    Pairs in the same bin count one half.  The bins are quantiles of the group's
    own scores, so a bin holds about a ``1 / bins`` share of its rows besides ties,
    and at most twice that share of the larger class: the error stays below
    ``2 / bins`` however the scores are concentrated.  Memory is bounded by
    groups x ``bins``.  Also returns ``n``, the rows used.
    """
    g = list(group_cols)
    used = scores.where(F.col(p).isNotNull()).select(F.struct(*g).alias("_g") if g else F.lit("").alias("_g"), F.col(label).cast("int").alias("_y"), F.col(p).cast("double").alias("_p"))
    used = used.withColumn("_k", F.to_json(F.struct("_g")))
    cuts = used.groupBy("_k").agg(F.percentile_approx("_p", [i / bins for i in range(1, bins)], 10 * bins).alias("cuts"))
    bounds = {r._k: np.unique(r.cuts) for r in cuts.collect()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, rows in batch.groupby("_k"):
                # A bound and the open range above it are bins of their own.
                at = np.searchsorted(bounds[k], rows["_p"], "left") + np.searchsorted(bounds[k], rows["_p"], "right")
                yield pd.DataFrame({"_k": k, "_y": rows["_y"], "_b": at})

    binned = used.select("_k", "_y", "_p").mapInPandas(place, "_k string, _y int, _b int")
    hist = binned.groupBy("_k", "_b").agg(F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg"))
    names = used.select("_k", "_g").distinct()
    hist = hist.join(names, "_k").select(*([f"_g.{c}" for c in g]), "_b", "_pos", "_neg")
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    agg = hist.groupBy(*g).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_w"),
        F.sum("_pos").alias("_n1"),
        F.sum("_neg").alias("_n0"),
    )
    denom = F.col("_n1") * F.col("_n0")
    return agg.select(
        *g,
        (F.col("_n1") + F.col("_n0")).cast("bigint").alias("n"),
        F.when(denom > 0, F.col("_w") / denom.cast("double")).alias("approx_auc"),
    )


def binary_metrics(
    scores: DataFrame, group_cols: Sequence[str], label: str = "label", p: str = "p"
) -> DataFrame:
    """All six metrics (acc, ll, roc_auc, acc_1s, acc_0s, avg_p) and n per group."""
    g = list(group_cols)
    used = scores.where(F.col(p).isNotNull())
    simple = used.groupBy(*g).agg(*binary_metric_aggs(label, p)) if g else used.agg(
        *binary_metric_aggs(label, p)
    )
    if not g:
        auc = exact_auc(used.withColumn("_all", F.lit(0)), ["_all"], label, p).drop("_all")
        return simple.crossJoin(auc)
    return simple.join(exact_auc(used, g, label, p), g, "left")


def fold_summary(per_fold: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unweighted means over folds, with twice the population std for acc, ll and roc_auc."""
    aggs = []
    for m in ("acc", "ll", "roc_auc"):
        aggs += [F.avg(m).alias(m), (F.stddev_pop(m) * 2).alias(f"{m}_2sd")]
    aggs += [F.avg(m).alias(m) for m in ("acc_1s", "acc_0s", "avg_p")]
    return per_fold.groupBy(*group_cols).agg(*aggs)


def multiclass_metrics(
    probs: DataFrame, label: str = "label", probs_col: str = "probs", eps: float = 1e-7
) -> DataFrame:
    """Categorical cross-entropy (clipped) and arg-max accuracy over ten-class vectors."""
    p_true = F.element_at(F.col(probs_col), F.col(label) + 1)
    ce = -F.log(F.least(F.greatest(p_true, F.lit(eps)), F.lit(1.0 - eps)))
    argmax = F.array_position(F.col(probs_col), F.array_max(F.col(probs_col))) - 1
    return probs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ce).alias("cross_entropy"),
        F.avg((argmax == F.col(label)).cast("double")).alias("accuracy"),
    )
