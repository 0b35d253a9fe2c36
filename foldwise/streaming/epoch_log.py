"""Streamed ingestion of per-epoch training logs.

The log arrives as files of rows that may repeat exactly and may be up to
two hours late.  The stream is read under a declared schema, deduplicated
by (run, fold, epoch) within an event-time watermark, NaN losses become
NULL, and rows are appended to a Parquet table by a checkpointed file sink,
which gives exactly-once output across stops and restarts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.session import ensure_checkpoint_dir

EPOCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
# Rows arrive at most two hours after logging; the watermark keeps a margin.
LATENESS = "3 hours"


def clean_epoch_stream(stream: DataFrame) -> DataFrame:
    """Deduplicated epoch rows with NaN losses as NULL (streaming or batch input)."""
    def nan_null(c: str):
        return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)

    return (
        stream.withColumn("_event_at", F.col("logged_at").cast("timestamp"))
        .withWatermark("_event_at", LATENESS)
        .dropDuplicates(["run_id", "fold", "epoch", "_event_at"])
        .select("run_id", "fold", "epoch", nan_null("loss"), nan_null("val_loss"), "logged_at")
    )


def folder_stream(spark: SparkSession, source_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in a folder, or of a single file."""
    reader = spark.readStream.schema(EPOCH_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    where = spark._jvm.org.apache.hadoop.fs.Path(source_path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        # A file source watches a folder; a single file is picked by name.
        reader = reader.option("pathGlobFilter", where.getName())
        source_path = where.getParent().toString()
    return reader.parquet(source_path)


def ingest_epoch_log(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
    files_per_trigger: int | None = None,
) -> None:
    """Run the ingest stream over everything available now, then stop; restartable."""
    query = (
        clean_epoch_stream(folder_stream(spark, source_path, files_per_trigger))
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_epoch_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the epoch log into a fresh table and return the table's rows."""
    base = os.path.join(ensure_checkpoint_dir(spark), f"epoch_log_ingest_{uuid.uuid4().hex}")
    table = os.path.join(base, "table")
    ingest_epoch_log(spark, os.path.join(data_dir, "epoch_log.parquet"), table, os.path.join(base, "checkpoint"))
    return spark.read.schema(clean_epoch_stream(spark.read.schema(EPOCH_LOG_SCHEMA).parquet(
        os.path.join(data_dir, "epoch_log.parquet"))).schema).parquet(table)


STREAM_EPOCH_LOG_INGEST_SQL = """
SELECT DISTINCT run_id, fold, epoch, CASE WHEN isnan(loss) THEN NULL ELSE loss END AS loss,
       CASE WHEN isnan(val_loss) THEN NULL ELSE val_loss END AS val_loss, logged_at
FROM epoch_log
"""
