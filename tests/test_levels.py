import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from foldwise.plans.levels import ERROR_SLICES_SQL, TARGET_ENCODE_SQL, encode_targets, error_slices, target_encode


def test_own_target_is_never_learned(spark):
    train = spark.createDataFrame([(1, 1, 0, "a"), (2, 1, 1, "a"), (3, 0, 1, None), (4, 0, 2, "a")], "id long, target int, fold int, code string")
    test = spark.createDataFrame([(9, "a"), (10, None), (11, "new")], "id long, code string")
    values = {row.id: row.value for row in encode_targets(train, test, ["code"], 10.0).collect()}
    assert values[9] == pytest.approx((2 + 10 * 0.5) / 13) and values[11] == pytest.approx(0.5) and values[10] == pytest.approx(5 / 11)
    flipped = train.withColumn("target", F.when(F.col("id") == 2, 0).otherwise(F.col("target")))
    assert {row.id: row.value for row in encode_targets(flipped, test, ["code"], 10.0).collect()}[2] == values[2]
    one_fold = encode_targets(train.withColumn("fold", F.lit(0)), test, ["code"]).where("is_train")
    assert [row.value for row in one_fold.collect()] == [None] * 4


@pytest.mark.parametrize("job,sql", [(target_encode, TARGET_ENCODE_SQL), (error_slices, ERROR_SLICES_SQL)])
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
