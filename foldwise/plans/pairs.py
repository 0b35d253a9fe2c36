"""Season-results jobs: win ratios, the filled team-by-season panel, lagged
ratio differences for game pairs (the pair training and scoring sets), and
the small reports around them.
"""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.random import uniform_hash_sql
from foldwise.operators import games as G
from foldwise.session import Scratch, scratch_path
from foldwise.sources.tables import read_table
from foldwise.sources.writers import NullValuesError, checked_write, overwrite_roundtrip

SEASON_FLOOR = 2008
LAGS = 6
COIN_SEED = 0

# Valid games as SQL: one row per game_id, with a loser, two different teams
# and the winner ahead.
VALID_GAMES_SQL = """
SELECT DISTINCT game_id, season, wteam, lteam, wscore, lscore
FROM season_games
WHERE lteam IS NOT NULL AND wteam <> lteam AND wscore > lscore
"""

_PANEL_CTES = f"""
valid AS ({VALID_GAMES_SQL}),
results AS (
  SELECT season, wteam AS team, 1 AS won FROM valid
  UNION ALL SELECT season, lteam AS team, 0 AS won FROM valid),
ratios AS (
  SELECT season, team, count(*) AS games, sum(won) AS wins, sum(won) / count(*) AS win_ratio
  FROM results GROUP BY season, team),
known AS (SELECT DISTINCT team FROM results),
seasons AS (SELECT DISTINCT season FROM valid),
panel AS (
  SELECT s.season, k.team, r.win_ratio IS NOT NULL AS played,
         coalesce(r.win_ratio, 0.5) AS win_ratio
  FROM known k CROSS JOIN seasons s
  LEFT JOIN ratios r ON r.season = s.season AND r.team = k.team)
"""


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.valid_games(read_table(spark, data_dir, "season_games"))


WIN_RATIOS_SQL = f"""
WITH {_PANEL_CTES}
SELECT season, team, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins, win_ratio
FROM ratios
"""


def win_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins over valid games per season and team that played."""
    return G.win_ratios(_valid(spark, data_dir)).select(
        "season", "team", "games", "wins", "win_ratio"
    )


FILL_MISSING_ENTITIES_SQL = f"""
WITH {_PANEL_CTES}
SELECT season, team, played, win_ratio FROM panel
"""


def fill_missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known team in every season with valid games; 0.5 where it did not play."""
    return G.filled_panel(_valid(spark, data_dir))


def ratio_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known team, one ``win_ratio_<season>`` column per panel season."""
    valid = _valid(spark, data_dir)
    seasons = G.panel_seasons(valid)
    panel = G.filled_panel(valid, seasons)
    wide = panel.groupBy("team").pivot("season", seasons).agg(F.first("win_ratio"))
    return wide.select("team", *[F.col(str(s)).alias(f"win_ratio_{s}") for s in seasons])


RATIO_MATRIX_SQL = f"""
WITH {_PANEL_CTES}
SELECT * FROM (PIVOT (SELECT team, 'win_ratio_' || CAST(season AS VARCHAR) AS season_col, win_ratio FROM panel)
               ON season_col USING first(win_ratio) GROUP BY team)
"""


CHECK_COVERAGE_SQL = f"""
WITH {_PANEL_CTES},
per_season AS (
  SELECT s.season,
         (SELECT count(*) FROM known) AS known_teams,
         (SELECT count(*) FROM ratios r WHERE r.season = s.season) AS teams_played,
         (SELECT count(*) FROM panel p WHERE p.season = s.season AND p.win_ratio IS NULL) AS null_ratios,
         (SELECT count(*) FROM panel p WHERE p.season = s.season) AS panel_teams
  FROM seasons s)
SELECT season, CAST(known_teams AS BIGINT) AS known_teams, CAST(teams_played AS BIGINT) AS teams_played,
       CAST(known_teams - teams_played AS BIGINT) AS missing_teams,
       CAST(null_ratios AS BIGINT) AS null_ratios,
       null_ratios = 0 AND panel_teams = known_teams AS complete
FROM per_season
"""


def coverage_report(valid: DataFrame, panel: DataFrame) -> DataFrame:
    """Per season: known teams, teams that played, the shortfall and panel completeness."""
    known = G.all_teams(valid).agg(F.count(F.lit(1)).alias("known_teams"))
    played = G.win_ratios(valid).groupBy("season").agg(F.count(F.lit(1)).alias("teams_played"))
    filled = panel.groupBy("season").agg(
        F.count_if(F.col("win_ratio").isNull()).alias("null_ratios"),
        F.count(F.lit(1)).alias("panel_teams"),
    )
    # `known` is a single row, so this join is a one-row broadcast.
    report = played.join(filled, "season", "full").crossJoin(F.broadcast(known))
    return report.select(
        "season",
        F.col("known_teams").cast("bigint").alias("known_teams"),
        F.coalesce("teams_played", F.lit(0)).cast("bigint").alias("teams_played"),
        (F.col("known_teams") - F.coalesce("teams_played", F.lit(0)))
        .cast("bigint")
        .alias("missing_teams"),
        F.coalesce("null_ratios", F.lit(0)).cast("bigint").alias("null_ratios"),
        (
            (F.coalesce("null_ratios", F.lit(0)) == 0)
            & (F.coalesce("panel_teams", F.lit(0)) == F.col("known_teams"))
        ).alias("complete"),
    )


def require_complete(report: DataFrame) -> None:
    """Raise if the filled panel of any season is incomplete, saying how many and which come first and last."""
    bad = report.where(~F.col("complete")).agg(F.count("*").alias("n"), F.min("season").alias("a"), F.max("season").alias("b")).first()
    if bad.n:
        raise RuntimeError(f"ratio panel incomplete for {bad.n} seasons between {bad.a} and {bad.b}")


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the ratio panel per season; fails if any season is incomplete."""
    valid = _valid(spark, data_dir)
    report = coverage_report(valid, G.filled_panel(valid))
    require_complete(report)
    return report


RELATIVE_LAGS_SQL = f"""
WITH {_PANEL_CTES}
SELECT p.team, p.season,
       {", ".join(f"l{i}.win_ratio AS lag_{i}" for i in range(LAGS))}
FROM panel p
{" ".join(f"LEFT JOIN panel l{i} ON l{i}.team = p.team AND l{i}.season = p.season - {i}" for i in range(LAGS))}
WHERE p.season >= {SEASON_FLOOR}
"""


def relative_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known team's filled ratio in each season from the floor and the five before."""
    panel = G.filled_panel(_valid(spark, data_dir))
    return G.relative_lags(panel, floor=SEASON_FLOOR, lags=LAGS)


ORIENT_PAIRS_SQL = f"""
WITH valid AS ({VALID_GAMES_SQL}),
coin AS (SELECT *, {uniform_hash_sql(COIN_SEED, "game_id")} < 0.5 AS heads FROM valid)
SELECT game_id, season,
       CASE WHEN heads THEN wteam ELSE lteam END AS team1,
       CASE WHEN heads THEN lteam ELSE wteam END AS team2,
       CASE WHEN heads THEN 1 ELSE 0 END AS result
FROM coin
"""


def orient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid games as ordered pairs with a result label, order by a per-game fair coin."""
    return G.orient_pairs(_valid(spark, data_dir), seed=COIN_SEED)


_REQUESTS_CTE = """
requests AS (
  SELECT id, list_filter(string_split(id, '_'), lambda x: length(x) > 0) AS raw_pieces FROM pair_requests),
trimmed AS (SELECT id, list_transform(raw_pieces, lambda x: trim(x)) AS pieces FROM requests),
parsed AS (
  SELECT id,
         CASE WHEN len(pieces) = 3 AND regexp_full_match(pieces[1], '[+-]?[0-9]+')
                   AND regexp_full_match(pieces[2], '[+-]?[0-9]+')
                   AND regexp_full_match(pieces[3], '[+-]?[0-9]+')
              THEN 1 ELSE 0 END AS shape_ok,
         TRY_CAST(pieces[1] AS INTEGER) AS s, TRY_CAST(pieces[2] AS INTEGER) AS t1,
         TRY_CAST(pieces[3] AS INTEGER) AS t2
  FROM trimmed),
checked AS (
  SELECT id, shape_ok = 1 AND s IS NOT NULL AND t1 IS NOT NULL AND t2 IS NOT NULL AS ok, s, t1, t2
  FROM parsed)
"""

PARSE_PAIR_ID_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT id, ok,
       CASE WHEN ok THEN s END AS season,
       CASE WHEN ok THEN t1 END AS team1,
       CASE WHEN ok THEN t2 END AS team2
FROM checked
"""


def parse_pair_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each requested pair id into season and two team ids, flagging bad ids."""
    return G.parse_pair_ids(read_table(spark, data_dir, "pair_requests"))


def _parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = G.parse_pair_ids(read_table(spark, data_dir, "pair_requests"))
    return parsed.where("ok").select(F.col("id").alias("Id"), "season", "team1", "team2")


LOOKUP_RATIO_SQL = f"""
WITH {_PANEL_CTES}, {_REQUESTS_CTE}
SELECT c.id AS Id, c.s AS season, c.t1 AS team1, p.win_ratio AS team1_ratio
FROM checked c LEFT JOIN panel p ON p.team = c.t1 AND p.season = c.s
WHERE c.ok
"""


def lookup_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed request with its first team's filled ratio in the request's season."""
    panel = G.filled_panel(_valid(spark, data_dir))
    requests = _parsed_requests(spark, data_dir)
    ratios = panel.select(
        F.col("team").alias("team1"), "season", F.col("win_ratio").alias("team1_ratio")
    )
    return requests.join(ratios, ["team1", "season"], "left").select(
        "Id", "season", "team1", "team1_ratio"
    )


PAIR_DIFFERENCES_SQL = f"""
WITH {_PANEL_CTES}, {_REQUESTS_CTE}
SELECT c.id AS Id, s.season AS ratio_season, a.win_ratio - b.win_ratio AS wr_diff
FROM checked c CROSS JOIN seasons s
LEFT JOIN panel a ON a.team = c.t1 AND a.season = s.season
LEFT JOIN panel b ON b.team = c.t2 AND b.season = s.season
WHERE c.ok
"""


def pair_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed request and panel season: team1's minus team2's filled ratio."""
    valid = _valid(spark, data_dir)
    season_list = G.panel_seasons(valid)
    panel = G.filled_panel(valid, season_list)
    maps = G.team_ratio_maps(panel)
    requests = _parsed_requests(spark, data_dir)
    m1 = maps.select(F.col("team").alias("team1"), F.col("ratios").alias("_r1"))
    m2 = maps.select(F.col("team").alias("team2"), F.col("ratios").alias("_r2"))
    joined = requests.join(m1, "team1", "left").join(m2, "team2", "left")
    arr = F.array(*[F.lit(s) for s in season_list]).cast("array<int>")
    exploded = joined.select("Id", "_r1", "_r2", F.explode(arr).alias("ratio_season"))
    return exploded.select(
        "Id",
        "ratio_season",
        (
            F.try_element_at("_r1", F.col("ratio_season"))
            - F.try_element_at("_r2", F.col("ratio_season"))
        ).alias("wr_diff"),
    )


ALL_ENTITIES_SQL = f"""
WITH valid AS ({VALID_GAMES_SQL})
SELECT DISTINCT team FROM (SELECT wteam AS team FROM valid UNION ALL SELECT lteam FROM valid)
ORDER BY team
"""


def all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team in a valid game, ascending."""
    return G.all_teams(_valid(spark, data_dir)).orderBy("team")


DISTINCT_KEYS_SQL = """
SELECT season, count(*) AS n_rows FROM season_games
WHERE season IS NOT NULL GROUP BY season ORDER BY season
"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seasons of all stored rows with their stored row counts."""
    games = read_table(spark, data_dir, "season_games")
    return (
        games.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("season")
    )


FILTER_SEASONS_SQL = f"""
SELECT game_id, season, wteam, lteam FROM season_games WHERE season >= {SEASON_FLOOR}
"""


def filter_seasons(
    spark: SparkSession, data_dir: str, season: int | None = None, floor: int = SEASON_FLOOR
) -> DataFrame:
    """Stored game rows of one season, or of every season from a floor (pushed to the scan)."""
    games = read_table(spark, data_dir, "season_games")
    cond = F.col("season") == season if season is not None else F.col("season") >= floor
    return games.where(cond).select("game_id", "season", "wteam", "lteam")


PREVIEW_SQL = f"""
WITH valid AS ({VALID_GAMES_SQL})
SELECT game_id, season, wteam, lteam, wscore, lscore FROM valid ORDER BY game_id LIMIT 5
"""


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n valid games by game_id (a top-n, so only n rows leave each task)."""
    return _valid(spark, data_dir).orderBy("game_id").limit(n)


TEAM_SEASON_SUMMARY_SQL = f"""
WITH {_PANEL_CTES}
SELECT r.season, r.team, t.team_name, CAST(r.games AS BIGINT) AS games,
       CAST(r.wins AS BIGINT) AS wins, CAST(r.games - r.wins AS BIGINT) AS losses, r.win_ratio,
       CAST(rank() OVER (PARTITION BY r.season ORDER BY r.win_ratio DESC) AS BIGINT) AS season_rank
FROM ratios r LEFT JOIN teams t ON t.team_id = r.team
"""


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season table per team: games, wins, losses, ratio and rank within the season."""
    teams = read_table(spark, data_dir, "teams")
    return G.season_table(_valid(spark, data_dir), teams)


PAIR_TRAINING_SET_SQL = f"""
WITH {_PANEL_CTES},
coin AS (SELECT *, {uniform_hash_sql(COIN_SEED, "game_id")} < 0.5 AS heads FROM valid),
pairs AS (
  SELECT game_id, season,
         CASE WHEN heads THEN wteam ELSE lteam END AS team1,
         CASE WHEN heads THEN lteam ELSE wteam END AS team2,
         CASE WHEN heads THEN 1 ELSE 0 END AS result
  FROM coin WHERE season >= {SEASON_FLOOR})
SELECT p.game_id, p.season, p.team1, p.team2, p.result,
       {", ".join(f"a{i}.win_ratio - b{i}.win_ratio AS wr_diff_{i}" for i in range(LAGS))}
FROM pairs p
{" ".join(f"LEFT JOIN panel a{i} ON a{i}.team = p.team1 AND a{i}.season = p.season - {i} LEFT JOIN panel b{i} ON b{i}.team = p.team2 AND b{i}.season = p.season - {i}" for i in range(LAGS))}
"""


def build_pair_training_set(
    games: DataFrame, floor: int = SEASON_FLOOR, lags: int = LAGS, seed: int = COIN_SEED
) -> tuple[DataFrame, DataFrame]:
    """Labelled pairs with lagged ratio differences, plus the panel coverage report.

    Ratios use all valid games (earlier seasons feed the lags); only games
    from ``floor`` on become rows.
    """
    valid = G.valid_games(games)
    seasons = G.panel_seasons(valid)
    panel = G.filled_panel(valid, seasons)
    pairs = G.orient_pairs(valid.where(F.col("season") >= floor), seed=seed)
    out = G.add_ratio_differences(pairs, panel, lags=lags)
    return out, coverage_report(valid, panel)


def pair_training_set(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Season results to labelled team pairs with six lagged win-ratio differences.

    Validates and deduplicates games, fills absent teams with 0.5 and checks that the
    panel covers every known team in every season.  A difference is null where a
    season has no valid games.  The rows are then only returned, with a warning, and not
    written to ``out_path``, by default a new folder of the run.
    """
    out_path = out_path or scratch_path(spark, "pair_training_set")
    # Written once: seasons, panel, report and rows all read the valid games.
    games = Scratch(spark, "valid-games").table(G.valid_games(read_table(spark, data_dir, "season_games")), keep=True)
    out, report = build_pair_training_set(games)
    require_complete(report)
    out = Scratch(spark, "pairs").table(out, keep=True)
    try:
        checked_write(out, out_path)
    except NullValuesError as refused:
        warnings.warn(str(refused), stacklevel=2)
    return out


PAIR_SCORING_SET_SQL = f"""
WITH {_PANEL_CTES}, {_REQUESTS_CTE}
SELECT c.id AS Id, c.s AS season, c.t1 AS team1, c.t2 AS team2,
       {", ".join(f"a{i}.win_ratio - b{i}.win_ratio AS wr_diff_{i}" for i in range(LAGS))}
FROM checked c
{" ".join(f"LEFT JOIN panel a{i} ON a{i}.team = c.t1 AND a{i}.season = c.s - {i} LEFT JOIN panel b{i} ON b{i}.team = c.t2 AND b{i}.season = c.s - {i}" for i in range(LAGS))}
WHERE c.ok
"""


def build_pair_scoring_set(
    games: DataFrame, requests: DataFrame, lags: int = LAGS
) -> tuple[DataFrame, DataFrame]:
    """Lagged differences for requested pairs, and the quarantined ids that do not parse."""
    valid = G.valid_games(games)
    panel = G.filled_panel(valid)
    parsed = G.parse_pair_ids(requests)
    good = parsed.where("ok").select(F.col("id").alias("Id"), "season", "team1", "team2")
    bad = parsed.where(~F.col("ok")).select("id", F.lit("unparsable id").alias("reason"))
    return G.add_ratio_differences(good, panel, lags=lags), bad


def pair_scoring_set(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Lagged win-ratio differences for each requested pair that parses."""
    out_path = out_path or scratch_path(spark, "pair_scoring_set")
    quarantine_path = quarantine_path or scratch_path(spark, "pair_scoring_set")
    out, bad = build_pair_scoring_set(
        read_table(spark, data_dir, "season_games"), read_table(spark, data_dir, "pair_requests")
    )
    bad.write.mode("overwrite").parquet(quarantine_path)
    out.write.mode("overwrite").parquet(out_path)
    return out


DATASET_ROUNDTRIP_SQL = """
SELECT game_id, season, wteam, lteam, wscore, lscore, recorded_at FROM season_games
"""


def dataset_roundtrip(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Overwrite a named intermediate copy of the games table and read it back."""
    games = read_table(spark, data_dir, "season_games").select(
        "game_id", "season", "wteam", "lteam", "wscore", "lscore", "recorded_at"
    )
    return overwrite_roundtrip(games, path or "season_games_copy")


def _solve_season(teams: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from (team, opponent, games, margin), one row per pair of teams."""
    names = np.unique(teams["team"])
    own, other = (np.searchsorted(names, teams[c]) for c in ("team", "opponent"))
    met = np.zeros((len(names), len(names)))
    np.add.at(met, (own, other), teams["games"].to_numpy())
    margin = np.bincount(own, teams["margin"], len(names))
    games = met.sum(1)
    rating = np.linalg.solve(np.diag(games + 1) - met, margin)
    return pd.DataFrame(
        {
            "season": teams["season"].iloc[0],
            "team": names,
            "games": games.astype(int),
            "avg_margin": margin / games,
            "schedule": (met @ rating / games).round(6) + 0.0,
            "rating": rating.round(6) + 0.0,
        }
    )


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score margins per season and team, adjusted for the strength of the opponents.

    Games are summed by pair of teams first, so a season's task has at most a row
    for each pair, however many games there are.
    """
    valid = _valid(spark, data_dir)
    margin = F.col("wscore") - F.col("lscore")
    sides = F.array(
        F.struct(F.col("wteam").alias("team"), F.col("lteam").alias("opponent"), margin.alias("margin")),
        F.struct(F.col("lteam").alias("team"), F.col("wteam").alias("opponent"), (-margin).alias("margin")),
    )
    met = valid.select("season", F.explode(sides).alias("s")).groupBy("season", "s.team", "s.opponent")
    met = met.agg(F.count("*").alias("games"), F.sum("s.margin").alias("margin"))
    schema = "season int, team int, games long, avg_margin double, schedule double, rating double"
    return met.groupBy("season").applyInPandas(_solve_season, schema)
