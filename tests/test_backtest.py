import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of_spark, sf_dir
from foldwise.operators.form import known_before
from foldwise.operators.games import valid_games
from foldwise.operators.metrics import exact_auc
from foldwise.plans.backtest import backtest, season_backtest
from foldwise.plans.pairs import VALID_GAMES_SQL

KNOWN_BEFORE_SQL = f"""
WITH valid AS (SELECT DISTINCT v.*, day_num FROM ({VALID_GAMES_SQL}) v JOIN season_games USING (game_id)),
sides AS (SELECT season, day_num, wteam AS team, 1 AS won FROM valid UNION ALL SELECT season, day_num, lteam, 0 FROM valid),
games AS (SELECT game_id, season, day_num, least(wteam, lteam) AS team1, greatest(wteam, lteam) AS team2, CAST(wteam < lteam AS INT) AS result FROM valid)
SELECT game_id, season, team1, team2, result,
       coalesce((SELECT avg(won) FROM sides s WHERE s.season = g.season AND s.team = team1 AND s.day_num < g.day_num), 0.5)
       - coalesce((SELECT avg(won) FROM sides s WHERE s.season = g.season AND s.team = team2 AND s.day_num < g.day_num), 0.5),
       {", ".join(f"coalesce((SELECT avg(won) FROM sides s WHERE s.season = g.season - {k} AND s.team = team1), 0.5) - coalesce((SELECT avg(won) FROM sides s WHERE s.season = g.season - {k} AND s.team = team2), 0.5)" for k in range(1, 6))}
FROM games g
"""


def test_features_match_sql(spark, data_dir):
    found = known_before(valid_games(spark.read.parquet(f"{data_dir}/season_games.parquet"), "day_num"))
    expected = [tuple(round(x, 6) + 0.0 if isinstance(x, float) else x for x in row) for row in duck(data_dir).execute(KNOWN_BEFORE_SQL).fetchall()]
    assert rows_of_spark(found) == sorted(expected, key=repr)


def test_forecasts_are_better_than_chance(spark, tmp_path):
    data_dir = sf_dir("0.1")
    found = season_backtest(spark, data_dir, str(tmp_path / "metrics"))
    seasons = {row.season: row for row in spark.read.parquet(str(tmp_path / "metrics")).collect()}
    assert min(seasons) == 2009 and all(0 < row.roc_auc < 1 for row in seasons.values())
    games = spark.read.parquet(f"{data_dir}/season_games.parquet")
    assert found.count() == valid_games(games).where("season >= 2009").count()
    assert found.where("p IS NULL OR p < 0 OR p > 1").isEmpty()
    # Models of 2009 alone have fewer games than they need.
    assert exact_auc(found.where("season > 2009").select("p", F.col("result").alias("label")), []).first().roc_auc >= 0.65


def test_later_games_change_nothing(spark, small_dir):
    games = spark.read.parquet(f"{small_dir}/season_games.parquet").where("season <= 2011")
    until = games.where("season < 2011 OR day_num <= 60")
    known = {row.game_id: row for row in backtest(games).where("season < 2011").collect()}
    part = backtest(until)
    assert {row.game_id: row for row in part.where("season < 2011").collect()} == known
    last = {row.game_id: row.wr_diff_0 for row in part.where("season = 2011").collect()}
    assert last.items() <= {row.game_id: row.wr_diff_0 for row in backtest(games).collect()}.items()


def test_no_forecast_without_both_results(spark):
    # Made-up results in which the team with the smaller id always wins.
    rows = [(k, 2008 + k // 4, k % 4, 1, 2, 9, 5) for k in range(12)]
    games = spark.createDataFrame(rows, "game_id long, season int, day_num int, wteam int, lteam int, wscore int, lscore int")
    assert [(row.wr_diff_0, row.p) for row in backtest(games).orderBy("game_id").collect()] == [(pytest.approx(d), None) for d in (0, 1, 1, 1) * 2]
    assert backtest(games.limit(0)).collect() == []
