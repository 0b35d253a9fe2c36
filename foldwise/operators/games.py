"""Head-to-head season results turned into win ratios and lagged pair features.

The input is one row per game: ``season``, winner ``wteam`` and loser
``lteam`` (plus scores).  A game is *valid* when it has a loser, the two
teams differ and the winner outscored the loser; repeated deliveries of a
``game_id`` are exact copies and count once.

Shapes at scale: games grow without bound, while the team-by-season panel
has (teams x seasons) rows.  Aggregates use partial (map-side) aggregation,
so a team that plays a tenth of all games is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions import parse_int_strict, split_nonempty, uniform_hash

GAME_COLUMNS = ["game_id", "season", "wteam", "lteam", "wscore", "lscore"]
# Filled ratio for a known team that did not play in a season.
MISSING_SEASON_RATIO = 0.5


def valid_games(games: DataFrame, *more: str) -> DataFrame:
    """One row per valid game_id, with the game columns and ``more`` only."""
    return (
        games.select(*GAME_COLUMNS, *more)
        .where(
            F.col("lteam").isNotNull()
            & (F.col("wteam") != F.col("lteam"))
            & (F.col("wscore") > F.col("lscore"))
        )
        .dropDuplicates(["game_id"])
    )


def invalid_reason() -> Column:
    """Why a stored game row is invalid, or NULL when it is valid."""
    return (
        F.when(F.col("lteam").isNull(), F.lit("null_lteam"))
        .when(F.col("wteam") == F.col("lteam"), F.lit("same_team"))
        .when(F.col("wscore") <= F.col("lscore"), F.lit("winner_not_ahead"))
    )


def team_results(valid: DataFrame) -> DataFrame:
    """Two rows per valid game: (season, team, won)."""
    side = F.explode(
        F.array(
            F.struct(F.col("wteam").alias("team"), F.lit(1).alias("won")),
            F.struct(F.col("lteam").alias("team"), F.lit(0).alias("won")),
        )
    ).alias("side")
    return valid.select("season", side).select("season", "side.team", "side.won")


def win_ratios(valid: DataFrame) -> DataFrame:
    """Per season and team that played: games, wins and wins / games."""
    return (
        team_results(valid)
        .groupBy("season", "team")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("won").cast("bigint").alias("wins"))
        .withColumn("win_ratio", F.col("wins") / F.col("games"))
    )


def all_teams(valid: DataFrame) -> DataFrame:
    """Distinct teams appearing as winner or loser of a valid game."""
    return (
        valid.select(F.explode(F.array("wteam", "lteam")).alias("team"))
        .distinct()
    )


def panel_seasons(valid: DataFrame) -> list[int]:
    """Sorted seasons with at least one valid game: the columns of the ratio matrix."""
    return sorted(r.season for r in valid.select("season").distinct().collect())


def filled_panel(
    valid: DataFrame,
    seasons: Sequence[int] | None = None,
    fill: float = MISSING_SEASON_RATIO,
) -> DataFrame:
    """Every known team in every panel season: (season, team, played, win_ratio).

    Without ``seasons`` these are the seasons with a valid game.  Every team
    meets every season, as the panel asks for, and the played ratios are
    left-joined on (season, team).
    """
    if seasons is None:
        # One row that holds all seasons.
        listed = F.broadcast(valid.agg(F.collect_set("season").alias("seasons")))
        grid = all_teams(valid).crossJoin(listed).select(F.explode("seasons").alias("season"), "team")
    else:
        season_list = F.array(*[F.lit(int(s)) for s in seasons]).cast("array<int>")
        grid = all_teams(valid).select(F.explode(season_list).alias("season"), "team")
    ratios = win_ratios(valid).select("season", "team", "win_ratio")
    return (
        grid.join(ratios, ["season", "team"], "left")
        .select(
            "season",
            "team",
            F.col("win_ratio").isNotNull().alias("played"),
            F.coalesce(F.col("win_ratio"), F.lit(fill)).alias("win_ratio"),
        )
    )


def team_ratio_maps(panel: DataFrame) -> DataFrame:
    """One row per team with ``ratios``: a map from season to filled ratio.

    A map holds at most the panel's seasons, so the row stays small however
    many games the team played.
    """
    return panel.groupBy("team").agg(
        F.map_from_entries(F.collect_list(F.struct("season", "win_ratio"))).alias("ratios")
    )


def lag_ratio(ratios: Column, season: Column, lag: int) -> Column:
    return F.try_element_at(ratios, season - F.lit(lag))


def relative_lags(panel: DataFrame, floor: int = 2008, lags: int = 6) -> DataFrame:
    """Per known team and panel season >= floor: its filled ratio in season - i."""
    maps = team_ratio_maps(panel)
    rows = panel.where(F.col("season") >= floor).select("team", "season")
    out = rows.join(maps, "team")
    return out.select(
        "team",
        "season",
        *[lag_ratio(F.col("ratios"), F.col("season"), i).alias(f"lag_{i}") for i in range(lags)],
    )


def orient_pairs(valid: DataFrame, seed: int = 0) -> DataFrame:
    """Each valid game as (team1, team2, result) ordered by a fair per-game coin."""
    heads = uniform_hash(seed, F.col("game_id")) < 0.5
    return valid.select(
        "game_id",
        "season",
        F.when(heads, F.col("wteam")).otherwise(F.col("lteam")).alias("team1"),
        F.when(heads, F.col("lteam")).otherwise(F.col("wteam")).alias("team2"),
        F.when(heads, F.lit(1)).otherwise(F.lit(0)).alias("result"),
    )


def add_ratio_differences(
    pairs: DataFrame, panel: DataFrame, lags: int = 6, season_col: str = "season"
) -> DataFrame:
    """Add ``wr_diff_i`` = ratio(team1, season - i) - ratio(team2, season - i).

    Two joins against the per-team map table (one row per known team).  A
    team absent from the panel, or a season - i outside it, gives NULL.
    """
    maps = team_ratio_maps(panel)
    m1 = maps.select(F.col("team").alias("team1"), F.col("ratios").alias("_r1"))
    m2 = maps.select(F.col("team").alias("team2"), F.col("ratios").alias("_r2"))
    joined = pairs.join(m1, "team1", "left").join(m2, "team2", "left")
    season = F.col(season_col)
    diffs = [
        (lag_ratio(F.col("_r1"), season, i) - lag_ratio(F.col("_r2"), season, i)).alias(
            f"wr_diff_{i}"
        )
        for i in range(lags)
    ]
    return joined.select(*pairs.columns, *diffs)


def parse_pair_ids(requests: DataFrame, id_col: str = "id") -> DataFrame:
    """Split ``<season>_<team1>_<team2>`` ids; ``ok`` is false when they do not parse."""
    pieces = split_nonempty(F.col(id_col), "_")
    three = F.size(pieces) == 3
    vals = [F.when(three, parse_int_strict(F.get(pieces, i))) for i in range(3)]
    ok = three & vals[0].isNotNull() & vals[1].isNotNull() & vals[2].isNotNull()
    return requests.select(
        F.col(id_col).alias("id"),
        ok.alias("ok"),
        *[F.when(ok, v).alias(n) for v, n in zip(vals, ["season", "team1", "team2"])],
    )


def season_table(valid: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Per season and team: games, wins, losses, win ratio and rank by ratio.

    The rank window is partitioned by season; a season's teams are a small
    set, so no partition grows with the number of games.
    """
    ratios = win_ratios(valid)
    ranked = ratios.withColumn("losses", F.col("games") - F.col("wins")).withColumn(
        "season_rank", F.rank().over(Window.partitionBy("season").orderBy(F.desc("win_ratio")))
    )
    if teams is not None:
        names = teams.select(F.col("team_id").alias("team"), "team_name")
        ranked = ranked.join(names, "team", "left")
    else:
        ranked = ranked.withColumn("team_name", F.lit(None).cast("string"))
    return ranked.select(
        "season",
        "team",
        "team_name",
        "games",
        "wins",
        "losses",
        "win_ratio",
        F.col("season_rank").cast("bigint").alias("season_rank"),
    )
