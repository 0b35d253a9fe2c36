"""What was known about two teams on the morning of a game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.games import MISSING_SEASON_RATIO, lag_ratio, team_ratio_maps, win_ratios


def ratios_before_day(valid: DataFrame) -> DataFrame:
    """(season, team, day_num, ratio) for each day on which a team plays: its win ratio over earlier days.

    The ratio is null on a team's first day.  Games are summed per day before the running
    sum, so a team's season has at most one row per day.
    """
    sides = F.explode(F.array(F.struct(F.col("wteam").alias("team"), F.lit(1).alias("won")), F.struct(F.col("lteam").alias("team"), F.lit(0).alias("won"))))
    days = valid.select("season", "day_num", sides.alias("side")).groupBy("season", "side.team", "day_num").agg(F.count("*").alias("games"), F.sum("side.won").alias("wins"))
    earlier = Window.partitionBy("season", "team").orderBy("day_num").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("season", "team", "day_num", (F.sum("wins").over(earlier) / F.sum("games").over(earlier)).alias("ratio"))


def known_before(valid: DataFrame, lags: int = 6, fill: float = MISSING_SEASON_RATIO) -> DataFrame:
    """Each game of ``valid`` with what earlier days tell about its teams.

    Returns game_id, season, team1 (the smaller id), team2, result (1 if team1 won) and
    wr_diff_0 to wr_diff_<lags - 1>, team1's win ratio less team2's: so far this season, and
    over whole earlier seasons.  A team without such games has the ratio ``fill``.
    """
    games = valid.select("game_id", "season", "day_num", F.least("wteam", "lteam").alias("team1"), F.greatest("wteam", "lteam").alias("team2"), (F.col("wteam") < F.col("lteam")).cast("int").alias("result"))
    now, before = ratios_before_day(valid), team_ratio_maps(win_ratios(valid))
    for k in (1, 2):
        games = games.join(now.select("season", "day_num", F.col("team").alias(f"team{k}"), F.col("ratio").alias(f"now{k}")), ["season", "day_num", f"team{k}"])
        games = games.join(before.select(F.col("team").alias(f"team{k}"), F.col("ratios").alias(f"before{k}")), f"team{k}")

    def ratio(k: int, lag: int) -> Column:
        return F.coalesce(lag_ratio(F.col(f"before{k}"), F.col("season"), lag) if lag else F.col(f"now{k}"), F.lit(fill))

    return games.select("game_id", "season", "team1", "team2", "result", *((ratio(1, lag) - ratio(2, lag)).alias(f"wr_diff_{lag}") for lag in range(lags)))
