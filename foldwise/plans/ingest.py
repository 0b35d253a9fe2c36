"""Ingestion jobs: read raw contest files under declared schemas, validate
them, write clean typed tables and report what was found per file or season.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import quote
from foldwise.operators import games as G
from foldwise.session import scratch_path
from foldwise.sources.schemas import bank_schema, claims_schema
from foldwise.sources.writers import append_new
from foldwise.sources.tables import read_table

CONTESTS = {
    "claims": (claims_schema(True), claims_schema(False)),
    "bank": (bank_schema(True), bank_schema(False)),
}
LATE_AFTER_DAYS = 3

SEASON_GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("day_num", T.IntegerType()),
        T.StructField("wteam", T.IntegerType()),
        T.StructField("wscore", T.IntegerType()),
        T.StructField("lteam", T.IntegerType()),
        T.StructField("lscore", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


def _nan_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(~F.isnan(F.col(quote(f.name))), F.col(quote(f.name))).alias(f.name)
            if isinstance(f.dataType, T.DoubleType)
            else F.col(quote(f.name))
            for f in df.schema.fields
        ]
    )


def _file_report(raw: DataFrame, source: str, is_train: bool) -> DataFrame:
    """rows_read, repeated_rows, rows_kept, nan_values, bad_targets for one file."""
    kept = raw.dropDuplicates(["id"])
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.DoubleType)]
    nan_cells = reduce(
        lambda a, b: a + b, [F.isnan(F.col(quote(c))).cast("int") for c in doubles], F.lit(0)
    )
    bad_target = (
        F.count_if(F.col("target").isNull() | ~F.col("target").isin(0, 1)) if is_train else F.lit(0)
    )
    stats = kept.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.sum(nan_cells).alias("nan_values"),
        bad_target.alias("bad_targets"),
    )
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    return read.crossJoin(stats).select(
        F.lit(source).alias("source"),
        F.col("rows_read").cast("bigint"),
        (F.col("rows_read") - F.col("rows_kept")).cast("bigint").alias("repeated_rows"),
        F.col("rows_kept").cast("bigint"),
        F.coalesce(F.col("nan_values"), F.lit(0)).cast("bigint").alias("nan_values"),
        F.col("bad_targets").cast("bigint"),
    )


def ingest_claims_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the claims and bank train/test files under declared schemas and report per file.

    Fails if a contest's train and test feature columns differ.  With
    ``out_dir``, writes one clean table per file: one row per id, NaN as NULL.
    """
    out_dir = out_dir or scratch_path(spark, "ingest_claims_files")
    reports = []
    for contest, (train_schema, test_schema) in CONTESTS.items():
        train = read_table(spark, data_dir, f"{contest}_train", train_schema)
        test = read_table(spark, data_dir, f"{contest}_test", test_schema)
        # The files' own columns: a declared schema would fill a missing one with nulls.
        stored = [set(read_table(spark, data_dir, f"{contest}_{part}").columns) for part in ("train", "test")]
        missing = [sorted(set(df.columns) - own) for df, own in zip((train, test), stored)]
        if any(missing) or stored[0] - {"target"} != stored[1] - {"target"}:
            raise ValueError(f"{contest}: train and test feature columns differ: {sorted(stored[0] ^ stored[1])}, missing {missing}")
        overlap = (
            train.select("id").distinct().join(test.select("id").distinct(), "id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("id_overlap"))
        )
        for name, df, is_train in ((f"{contest}_train", train, True), (f"{contest}_test", test, False)):
            reports.append(_file_report(df, name, is_train).crossJoin(overlap))
            clean = _nan_to_null(df.dropDuplicates(["id"]))
            clean.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return reduce(DataFrame.unionByName, reports)


def _ingest_sql(name: str, train: bool, contest: str) -> str:
    schema = claims_schema(train) if contest == "claims" else bank_schema(train)
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    nan = " + ".join(f"CASE WHEN isnan({c}) THEN 1 ELSE 0 END" for c in doubles)
    bad = "count(*) FILTER (WHERE target IS NULL OR target NOT IN (0, 1))" if train else "0"
    return f"""
SELECT '{name}' AS source, CAST((SELECT count(*) FROM {name}) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM {name}) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) AS BIGINT) AS rows_kept, CAST(coalesce(sum({nan}), 0) AS BIGINT) AS nan_values,
       CAST({bad} AS BIGINT) AS bad_targets,
       CAST((SELECT count(*) FROM (SELECT DISTINCT id FROM {contest}_train) a
             JOIN (SELECT DISTINCT id FROM {contest}_test) b USING (id)) AS BIGINT) AS id_overlap
FROM (SELECT * FROM {name} QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)"""


INGEST_CLAIMS_FILES_SQL = "\nUNION ALL".join(
    _ingest_sql(f"{c}_{p}", p == "train", c) for c in ("claims", "bank") for p in ("train", "test")
)


INGEST_SEASON_GAMES_SQL = f"""
WITH g AS (SELECT * FROM season_games),
firsts AS (SELECT season, day_num, min(recorded_at) AS first_at FROM g GROUP BY season, day_num),
per_game AS (
  SELECT DISTINCT game_id, season,
         lteam IS NULL OR wteam = lteam OR wscore <= lscore AS invalid
  FROM g)
SELECT s.season, CAST(s.rows_read AS BIGINT) AS rows_read,
       CAST(s.rows_read - s.games AS BIGINT) AS repeated_rows,
       CAST(coalesce(p.invalid_games, 0) AS BIGINT) AS invalid_games,
       CAST(coalesce(p.games_kept, 0) AS BIGINT) AS games_kept,
       CAST(coalesce(l.late_rows, 0) AS BIGINT) AS late_rows
FROM (SELECT season, count(*) AS rows_read, count(DISTINCT game_id) AS games FROM g GROUP BY season) s
LEFT JOIN (SELECT season, count(*) FILTER (WHERE invalid) AS invalid_games,
                  count(*) FILTER (WHERE NOT invalid) AS games_kept FROM per_game GROUP BY season) p USING (season)
LEFT JOIN (SELECT g.season, count(*) AS late_rows FROM g JOIN firsts f USING (season, day_num)
           WHERE g.recorded_at > f.first_at + INTERVAL {LATE_AFTER_DAYS} DAY GROUP BY g.season) l USING (season)
"""


def season_games_report(games: DataFrame) -> DataFrame:
    """Per season: rows read, repeats, invalid and kept games, and late-arriving rows."""
    reads = games.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_distinct("game_id").alias("_games")
    )
    per_game = games.select("game_id", "season", G.invalid_reason().isNotNull().alias("_bad")).dropDuplicates(
        ["game_id"]
    )
    verdicts = per_game.groupBy("season").agg(
        F.count_if("_bad").alias("invalid_games"), F.count_if(~F.col("_bad")).alias("games_kept")
    )
    firsts = games.groupBy("season", "day_num").agg(F.min("recorded_at").alias("_first"))
    late = (
        games.join(firsts, ["season", "day_num"])
        .where(F.col("recorded_at") > F.col("_first") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    out = reads.join(verdicts, "season", "left").join(late, "season", "left")
    return out.select(
        "season",
        F.col("rows_read").cast("bigint"),
        (F.col("rows_read") - F.col("_games")).cast("bigint").alias("repeated_rows"),
        F.coalesce("invalid_games", F.lit(0)).cast("bigint").alias("invalid_games"),
        F.coalesce("games_kept", F.lit(0)).cast("bigint").alias("games_kept"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )


def split_games(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid distinct games, quarantined invalid rows with their reason)."""
    reason = G.invalid_reason()
    clean = games.where(reason.isNull()).dropDuplicates(["game_id"])
    quarantine = games.where(reason.isNotNull()).withColumn("reason", reason).dropDuplicates(["game_id"])
    return clean, quarantine


def ingest_season_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Season report of the raw results; upserts the clean and quarantine tables under ``out_dir``.

    Rows with one game_id are copies, so the upsert appends the games that a table
    doesn't have yet.  Slices may come in any order and again after a restart.
    ``out_dir`` is by default a new folder of the run.
    """
    out_dir = out_dir or scratch_path(spark, "ingest_season_games")
    games = read_table(spark, data_dir, "season_games", SEASON_GAMES_SCHEMA)
    clean, quarantine = split_games(games)
    for name, rows in (("games", clean), ("quarantine", quarantine)):
        append_new(rows, os.path.join(out_dir, name), "game_id")
    return season_games_report(games)
