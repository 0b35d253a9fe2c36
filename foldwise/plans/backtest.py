"""Forecast past games as if each season were still to come."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models import classifiers as C
from foldwise.operators.form import known_before
from foldwise.operators.games import valid_games
from foldwise.operators.metrics import binary_metrics
from foldwise.operators.splits import class_weights
from foldwise.session import Scratch, scratch_path
from foldwise.sources.tables import read_table

FIRST_TRAINING_SEASON = 2008
LAGS = 6
MODEL = C.Preset("logistic", {"penalty": "l1", "C": 0.01})


def season_models(known: DataFrame, features: list[str], first: int) -> DataFrame:
    """For each season after ``first``, a model of all games from ``first`` to the season before.

    ``known`` has season, result and ``features``.  Returns season, intercept and
    coefficients, a row for every season whose training games have both results.
    """
    counts = known.where(F.col("season") >= first).groupBy("season").agg(F.count("*").alias("n"), F.sum("result").alias("won")).orderBy("season").collect()
    models = []
    for season in (row.season for row in counts if row.season > first):
        n, won = (sum(row[name] for row in counts if row.season < season) for name in ("n", "won"))
        if 0 < won < n:
            training = class_weights(known.where(F.col("season").between(first, season - 1)), "result")
            model, _ = C.fit(MODEL, training, features, "result", "weight")
            models.append((season, float(model.intercept), model.coefficients.toArray().tolist()))
    return known.sparkSession.createDataFrame(models, "season int, intercept double, coefficients array<double>")


def backtest(games: DataFrame, first: int = FIRST_TRAINING_SEASON, lags: int = LAGS) -> DataFrame:
    """Forecast every game after season ``first`` from earlier games only.

    ``games`` holds stored results with their day_num.  Returns game_id, season, team1,
    team2, result, wr_diff_0 and p, the chance that team1 wins.  Games of the same day or
    later don't change a row.  p is null where no earlier season has both results.
    """
    features = [f"wr_diff_{lag}" for lag in range(lags)]
    # Written once: each season's model reads a longer part of it.
    known = Scratch(games.sparkSession, "backtest").table(known_before(valid_games(games, "day_num"), lags), keep=True)
    # One row per season.
    models = F.broadcast(season_models(known, features, first))
    margin = reduce(lambda total, k: total + F.col("coefficients")[k] * F.col(features[k]), range(lags), F.col("intercept"))
    forecast = known.where(F.col("season") > first).join(models, "season", "left")
    return forecast.select("game_id", "season", "team1", "team2", "result", "wr_diff_0", (1 / (1 + F.exp(-margin))).alias("p"))


def season_backtest(spark: SparkSession, data_dir: str, metrics_path: str | None = None) -> DataFrame:
    """How well the pair model would have forecast each game, from season 2009 on.

    The six metrics of every season are written to ``metrics_path``, by default a new
    folder of the run.
    """
    out = backtest(read_table(spark, data_dir, "season_games"))
    scored = out.where("p IS NOT NULL").select("season", F.col("result").alias("label"), "p")
    binary_metrics(scored, ["season"]).write.mode("overwrite").parquet(metrics_path or scratch_path(spark, "season_backtest"))
    return out
