import math
import os
from decimal import Decimal

import duckdb
import pytest

from foldwise.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            path = os.path.join(data_dir, f)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, sql, data_dir, check_columns=True):
    con = duck(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    got = rows_of_spark(df)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        # Sums in another order may fall on the other side of a rounding limit.
        assert len(g) == len(e) and all(x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 1.001e-6 for x, y in zip(g, e)), (g, e)
