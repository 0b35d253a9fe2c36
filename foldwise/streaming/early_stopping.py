"""Early-stopping decisions from a stream of per-epoch training logs.

Each run and fold has a state of its own with the epochs seen so far, so rows may
come late, repeated and out of order.  A group's standing goes out whenever it
changes; once training has stopped and no earlier epoch is missing, the decision is
final and the group is silent from then on.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from foldwise.plans.tuning import PATIENCE
from foldwise.session import scratch_path
from foldwise.streaming.epoch_log import EPOCH_LOG_SCHEMA, folder_stream

STANDING = "run_id long, fold int, stop_epoch int, best_epoch int, best_val_loss double, final boolean"


def standing(losses: dict[int, float | None], patience: int) -> tuple[int | None, int | None, float | None, bool]:
    """Stop epoch, best epoch, its loss, and whether later rows can't change them.

    A null never improves.  Training stops at the (patience + 1)-th epoch in a
    row without improvement.
    """
    best_epoch, best, since = None, None, 0
    for place, epoch in enumerate(sorted(losses), 1):
        loss = losses[epoch]
        if loss is not None and (best is None or loss < best):
            best_epoch, best, since = epoch, loss, 0
        else:
            since += 1
        if since > patience:
            return epoch, best_epoch, best, place == epoch
    return None, best_epoch, best, False


def watch(log: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Streamed standings (see ``STANDING``) of every run and fold of ``log``."""

    def step(key: tuple[Any, ...], rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        losses, final = json.loads(state.get[0]) if state.exists else ({}, False)
        before = dict(losses)
        for batch in rows:
            for epoch, loss in zip(batch["epoch"], batch["val_loss"]):
                losses.setdefault(str(int(epoch)), None if loss is None or math.isnan(loss) else float(loss))
        if final or losses == before:
            return
        found = standing({int(epoch): loss for epoch, loss in losses.items()}, patience)
        state.update((json.dumps([{} if found[3] else losses, found[3]]),))
        yield pd.DataFrame({"run_id": [key[0]], "fold": [key[1]], "stop_epoch": pd.array([found[0]], "Int32"), "best_epoch": pd.array([found[1]], "Int32"), "best_val_loss": [found[2]], "final": [found[3]]})

    return log.groupBy("run_id", "fold").applyInPandasWithState(step, STANDING, "known string", "update", GroupStateTimeout.NoTimeout)


def run_watch(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, files_per_trigger: int | None = None) -> None:
    """Write the standings of everything available now, then stop; restartable.

    Each micro-batch has a folder of its own, which a repeated batch overwrites.
    """

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={number}")

    stream = watch(folder_stream(spark, source_path, files_per_trigger))
    query = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).trigger(availableNow=True).foreachBatch(write).start()
    query.awaitTermination()


def latest_standings(spark: SparkSession, table_path: str) -> DataFrame:
    """The last standing of each run and fold."""
    last = F.max_by(F.struct("stop_epoch", "best_epoch", "best_val_loss"), "batch").alias("last")
    table = spark.read.schema(f"{STANDING}, batch long").parquet(table_path)
    return table.groupBy("run_id", "fold").agg(last).select("run_id", "fold", "last.*")


def stream_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where early stopping fires per run and fold, decided while the log streams in."""
    base = scratch_path(spark, "early-stopping")
    run_watch(spark, f"{data_dir}/epoch_log.parquet", f"{base}/table", f"{base}/checkpoint")
    return latest_standings(spark, f"{base}/table")
