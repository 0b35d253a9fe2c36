"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings this library is tested under.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on AQE being on and on ``spark.checkpoint.dir``.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("foldwise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a session on one machine may go without it: it gets a
    fresh temporary folder.  On a cluster a missing setting is an error, since
    executors could not read each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current is not None:
        return current
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    scratch = tempfile.mkdtemp(prefix="foldwise-ckpt-")
    spark.sparkContext.setCheckpointDir(scratch)
    spark.conf.set("spark.checkpoint.dir", scratch)
    return scratch


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path of this call's own under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables of one run, written to the session's checkpoint folder.

    A written table cuts the lineage: lost executors cost at most the tasks
    since the last table.  Leaving the ``with`` block removes every table that
    was not named in ``keep``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, scratch_path(spark, name)
        self._made: list[str] = []
        self._kept: set[str] = set()

    def path(self) -> str:
        """A new path, which is removed with the tables."""
        self._made.append(f"{self.root}/{len(self._made)}")
        return self._made[-1]

    def table(self, df: DataFrame, keep: bool = False, group_rows: int | None = None) -> DataFrame:
        """Write ``df`` and return the written table.

        Readers hold up to 4,096 rows of a row group at a time.  For large rows, ``group_rows`` limits the groups.
        """
        path = self.path()
        if keep:
            self._kept.add(path)
        limit = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
        df.write.options(compression="zstd", **limit).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc: object) -> None:
        for path in self._made:
            if path not in self._kept:
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
