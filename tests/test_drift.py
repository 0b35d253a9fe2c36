import pytest

from conftest import assert_same, rows_of_spark
from foldwise.operators.drift import column_drift
from foldwise.plans.drift import TRAIN_TEST_DRIFT_SQL, train_test_drift


def columns(spark, **values):
    names = list(values)
    return spark.createDataFrame(list(zip(*values.values())), ", ".join(f"{n} {'double' if n[0] == 'x' else 'string'}" for n in names))


def test_distances_of_small_columns(spark):
    nan = float("nan")
    train = columns(spark, id=["a"] * 4, x=[1.0, 2.0, 3.0, None], x_empty=[None, nan, None, None], s=["a", "a", "b", None], s_same=["ä", "a ", "A", "a"])
    test = columns(spark, id=["b"] * 4, x=[4.0, 2.0, 3.0, nan], x_empty=[1.0, 2.0, 3.0, 4.0], s=["c", "b", "c", "a"], s_same=["a", "ä", "a ", "A"])
    there, back = ({r.feature: r for r in column_drift(*sides).collect()} for sides in ((train, test), (test, train)))
    assert there["x"][1:] == (0, pytest.approx(1 / 3), None)
    assert there["x_empty"][1:] == (-1, None, None)
    assert there["s"][1:] == (-0.25, pytest.approx((abs(2 / 3 - 1 / 4) + abs(1 / 3 - 1 / 4) + 1 / 2) / 2), 0.5)
    assert there["s_same"][1:] == (0, 0, 0)
    assert {k: r.drift for k, r in there.items()} == pytest.approx({k: r.drift for k, r in back.items()})
    assert {k: r.null_gap for k, r in there.items()} == {k: -r.null_gap for k, r in back.items()}


def test_empty_tables_have_no_drift(spark):
    table = columns(spark, x=[1.0], s=["a"])
    assert rows_of_spark(column_drift(table, table.limit(0))) == [("s", None, None, None), ("x", None, None, None)]
    assert column_drift(table.limit(0), table.limit(0)).collect() == []


def test_odd_tables_match_sql(spark, odd_dir):
    assert_same(train_test_drift(spark, odd_dir), TRAIN_TEST_DRIFT_SQL, odd_dir)
