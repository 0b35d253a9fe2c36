"""Combining and exporting class probabilities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.sources.writers import write_headed_csv

N_CLASSES = 10


def fold_mean(per_fold: DataFrame, key: str, probs: str = "probs", n: int = N_CLASSES) -> DataFrame:
    """Unweighted element-wise mean of class-probability vectors over fold models, per key.

    Vectors are unpivoted to (key, class, p) and averaged with a grouped
    aggregate, so any number of folds is combined in one shuffle.
    """
    long = per_fold.select(key, F.posexplode(probs).alias("k", "p"))
    avg = long.groupBy(key, "k").agg(F.avg("p").alias("p"))
    return avg.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("k", "p"))), lambda e: e["p"]
        ).alias(probs)
    )


def export_binary(probs: DataFrame, path: str, id_col: str = "id", header=("ID", "PredictedProb")) -> DataFrame:
    """Write a headed CSV of id and P(class 1); returns the exported rows."""
    out = probs.select(F.col(id_col).cast("bigint").alias(header[0]), F.col("p").alias(header[1]))
    write_headed_csv(out, path)
    return out


def export_classes(probs: DataFrame, base_path: str, run_time: datetime, key: str = "img",
                   n: int = N_CLASSES) -> DataFrame:
    """Write c0..c(n-1) then the key as a headed CSV named with the run time (yyyy-MM-dd-HH-mm)."""
    out = probs.select(*[F.col("probs")[k].alias(f"c{k}") for k in range(n)], key)
    write_headed_csv(out, f"{base_path}_{run_time.strftime('%Y-%m-%d-%H-%M')}")
    return out
