import numpy as np
import pytest

from foldwise.plans.pairs import team_ratings
from foldwise.plans.scores import best_blend, blend_weights


def test_ratings_solve_their_equations(spark, data_dir, tmp_path):
    schema = spark.read.parquet(f"{data_dir}/season_games.parquet").select("game_id", "season", "wteam", "lteam", "wscore", "lscore").schema
    spark.createDataFrame([(1, 2010, 5, 6, 70, 60), (1, 2010, 5, 6, 70, 60), (2, 2010, 5, 5, 9, 1)], schema).write.parquet(str(tmp_path / "season_games.parquet"))
    assert sorted((r.team, r.games, r.rating, r.schedule) for r in team_ratings(spark, str(tmp_path)).collect()) == [(5, 1, 3.333333, -3.333333), (6, 1, -3.333333, 3.333333)]
    for r in team_ratings(spark, data_dir).collect():
        assert r.rating == pytest.approx(r.games * (r.avg_margin + r.schedule) / (r.games + 1), abs=1e-5)


def test_blend_has_the_lowest_loss(spark, data_dir):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 400)
    p = np.clip(np.stack([0.5 + (y - 0.5) * a + rng.normal(0, b, 400) for a, b in ((0.6, 0.2), (0.3, 0.2), (0.0, 0.1))], 1), 0.01, 0.99)
    df = spark.createDataFrame([(int(t), *map(float, row)) for t, row in zip(y, p)], "label int, a double, b double, c double")

    def loss(w):
        q = np.where(y == 1, p @ w, 1 - p @ w)
        return -np.log(q).mean()

    grid = [np.array([i, j, 40 - i - j]) / 40 for i in range(41) for j in range(41 - i)]
    assert loss(best_blend(df, ["a", "b", "c"])) <= min(map(loss, grid)) + 1e-6
    rows = blend_weights(spark, data_dir).collect()
    assert len(rows) == 4 and sum(r.weight for r in rows) == pytest.approx(1)
    assert all(r.blend_ll <= r.ll + 1e-6 for r in rows) and len({round(r.blend_ll, 12) for r in rows}) == 1
