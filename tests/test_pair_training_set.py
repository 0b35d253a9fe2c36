from pyspark.sql import functions as F

from conftest import assert_same
from foldwise.plans.pairs import PAIR_TRAINING_SET_SQL, pair_training_set


def test_seasons_without_games_give_nulls_and_no_written_table(spark, small_dir, tmp_path):
    games = spark.read.parquet(f"{small_dir}/season_games.parquet").where("season >= 2010")
    games.toPandas().to_parquet(tmp_path / "season_games.parquet", coerce_timestamps="us")
    rows = pair_training_set(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows.where("season = 2010 AND wr_diff_1 IS NULL").count() == rows.where("season = 2010").count() > 0
    assert rows.where(F.col("wr_diff_0").isNull()).isEmpty()
    assert not (tmp_path / "out").exists()
    assert_same(rows, PAIR_TRAINING_SET_SQL, str(tmp_path))


def test_complete_rows_are_written(spark, small_dir, tmp_path):
    rows = pair_training_set(spark, small_dir, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).exceptAll(rows).isEmpty()
