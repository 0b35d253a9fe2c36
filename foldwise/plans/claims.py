"""Jobs over the mixed claims files (and the numeric bank files where a job
profiles both): column roles, fills, standardization, codes, one-hot and
dummy columns, profiles, stacking of train and test, guarded writes and
file ingestion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import quote
from foldwise.functions.random import uniform_hash_sql
from foldwise.operators import encode as E
from foldwise.operators import profile as PR
from foldwise.operators.splits import random_holdout
from foldwise.sources.schemas import (
    BANK_FEATURES,
    CLAIMS_DROP_COLUMNS,
    CLAIMS_FEATURES,
    CLAIMS_NUMERIC_FEATURES,
    CLAIMS_STRING_COLUMNS,
    bank_schema,
    claims_schema,
)
from foldwise.sources.tables import read_table
from foldwise.sources.writers import NullValuesError, null_counts, resolve_path

META = ("id", "target")
# Column left out of one-hot and dummy encodings: thousands of levels.
HIGH_CARDINALITY = ("v22",)
ENCODED_STRING_COLUMNS = [c for c in CLAIMS_STRING_COLUMNS if c not in HIGH_CARDINALITY]


def _claims(spark: SparkSession, data_dir: str, name: str = "claims_train") -> DataFrame:
    return read_table(spark, data_dir, name)


def distinct_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per key; repeated keys are exact copies, so any one is kept."""
    return df.dropDuplicates([key])


# --- SQL helpers for the reference queries (DuckDB) --------------------------

_DEDUP = "SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"


def _unnest(cols: Sequence[str], value_fmt: str, name: str = "column_name") -> str:
    parts = ", ".join(
        f"struct_pack({name} := '{c}', value := {value_fmt.format(c=c)})" for c in cols
    )
    return f"unnest([{parts}])"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


# --- column roles ---------------------------------------------------------------

SELECT_BY_TYPE_SQL = """
SELECT column_name,
       CASE WHEN column_type IN ('VARCHAR') THEN 'string' ELSE 'number' END AS kind
FROM (DESCRIBE claims_train)
"""


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claims column classified as 'number' or 'string' from the schema."""
    return PR.column_kinds(_claims(spark, data_dir))


def categorical_blocks(
    df: DataFrame, categorical: Sequence[str] | None = None, key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """(categorical block, rest block), each keeping the row key."""
    if categorical is None:
        categorical = PR.string_columns(df)
    unknown = [c for c in categorical if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown categorical columns: {unknown}")
    cat = [key] + [c for c in categorical if c != key]
    rest = [key] + [c for c in df.columns if c != key and c not in set(categorical)]
    return df.select(*[quote(c) for c in cat]), df.select(*[quote(c) for c in rest])


SPLIT_CATEGORICALS_SQL = """
SELECT CASE WHEN column_name = 'id' OR column_type <> 'VARCHAR' THEN 'rest' ELSE 'categorical' END AS block,
       column_name
FROM (DESCRIBE claims_train)
UNION ALL SELECT 'categorical', 'id'
"""


def split_categoricals(
    spark: SparkSession, data_dir: str, categorical: Sequence[str] | None = None
) -> DataFrame:
    """Columns of the categorical block and of the remaining block, key in both."""
    cat, rest = categorical_blocks(_claims(spark, data_dir), categorical)
    rows = [("categorical", c) for c in cat.columns] + [("rest", c) for c in rest.columns]
    return spark.createDataFrame(rows, "block string, column_name string")


def feature_columns(columns: Sequence[str], meta: Sequence[str] = META) -> list[str]:
    """All columns but meta and label, sorted by name as binary text (v10 before v2)."""
    return sorted((c for c in columns if c not in set(meta)), key=lambda s: s.encode("utf-8"))


SELECT_FEATURES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column_name) AS INTEGER) AS position, column_name
FROM (DESCRIBE claims_train) WHERE column_name NOT IN ('id', 'target')
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature list and its fixed order."""
    cols = feature_columns(_claims(spark, data_dir).columns)
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string"
    )


def drop_listed(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns, failing on a name the table does not have."""
    missing_names = [n for n in names if n not in df.columns]
    if missing_names:
        raise ValueError(f"cannot drop unknown columns: {missing_names}")
    return df.drop(*names)


DROP_COLUMNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cid) AS INTEGER) AS position, name AS column_name
FROM pragma_table_info('claims_train')
WHERE name NOT IN ({", ".join(f"'{c}'" for c in CLAIMS_DROP_COLUMNS)})
"""


def drop_columns(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(CLAIMS_DROP_COLUMNS)
) -> DataFrame:
    """Remaining claims columns, in stored order, after removing the configured ones."""
    kept = drop_listed(_claims(spark, data_dir), list(names)).columns
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(kept)], "position int, column_name string"
    )


# --- fills and standardization --------------------------------------------------

FILL_NUMERIC_SQL = f"""
WITH d AS ({_DEDUP.format(t="claims_train")})
SELECT id, u.column_name, coalesce(u.value, -999.0) AS value
FROM (SELECT id, {_unnest(CLAIMS_NUMERIC_FEATURES, _clean("{c}"))} AS u FROM d)
"""


def fill_numeric(
    spark: SparkSession,
    data_dir: str,
    value: float = -999.0,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct claims rows with NULL/NaN numeric features replaced by ``value`` (long form)."""
    df = distinct_rows(_claims(spark, data_dir))
    cols = list(columns) if columns is not None else PR.numeric_columns(df, META)
    filled = E.fill_numeric(df.select("id", *cols), cols, value)
    return E.to_long(filled, ["id"], cols)


FILL_STRING_SQL = f"""
WITH d AS ({_DEDUP.format(t="claims_train")})
SELECT id, u.column_name, coalesce(u.value, '-') AS value
FROM (SELECT id, {_unnest(CLAIMS_STRING_COLUMNS, "{c}")} AS u FROM d)
"""


def fill_string(spark: SparkSession, data_dir: str, text: str = "-") -> DataFrame:
    """Distinct claims rows with NULL text replaced by ``text`` (long form)."""
    df = distinct_rows(_claims(spark, data_dir))
    cols = PR.string_columns(df)
    return E.to_long(E.fill_string(df.select("id", *cols), cols, text), ["id"], cols)


STANDARDIZE_SQL = f"""
WITH d AS ({_DEDUP.format(t="claims_train")}),
long AS (SELECT id, u.column_name, u.value FROM
         (SELECT id, {_unnest(CLAIMS_NUMERIC_FEATURES, _clean("{c}"))} AS u FROM d)),
stats AS (SELECT column_name, avg(value) AS m, stddev_samp(value) AS s FROM long GROUP BY column_name)
SELECT l.id, l.column_name,
       CASE WHEN s.s IS NULL OR s.s = 0 THEN NULL ELSE (l.value - s.m) / s.s END AS value
FROM long l JOIN stats s USING (column_name)
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claims rows with numeric features centred and scaled (long form)."""
    df = distinct_rows(_claims(spark, data_dir))
    cols = PR.numeric_columns(df, META)
    scaled = E.standardize(df.select("id", *cols), cols)
    return E.to_long(scaled, ["id"], cols)


# --- codes and dummies -----------------------------------------------------------


def stacked_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct train rows then distinct test rows, tagged; test target is NULL."""
    train = distinct_rows(_claims(spark, data_dir, "claims_train"))
    test = distinct_rows(_claims(spark, data_dir, "claims_test"))
    return stack(train, test)


def stack(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union by column name with ``is_train``; columns missing from test become NULL."""
    return train.withColumn("is_train", F.lit(True)).unionByName(
        test.withColumn("is_train", F.lit(False)), allowMissingColumns=True
    )


FACTORIZE_SQL = f"""
WITH st AS (
  SELECT *, 0 AS part FROM ({_DEDUP.format(t="claims_train")})
  UNION ALL BY NAME SELECT *, 1 AS part FROM ({_DEDUP.format(t="claims_test")})),
long AS (SELECT id, part, u.column_name, u.value AS level
         FROM (SELECT id, part, {_unnest(CLAIMS_STRING_COLUMNS, "{c}")} AS u FROM st)),
first_part AS (SELECT column_name, level, min(part) AS first_part
               FROM long WHERE level IS NOT NULL GROUP BY column_name, level),
firsts AS (SELECT f.column_name, f.level, f.first_part, min(l.id) AS first_id
           FROM first_part f JOIN long l
             ON l.column_name = f.column_name AND l.level = f.level AND l.part = f.first_part
           GROUP BY f.column_name, f.level, f.first_part)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_part, first_id) - 1 AS INTEGER) AS code,
       CAST(first_id AS BIGINT) AS first_id
FROM firsts
"""


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionary of every claims string column by first appearance, train then test."""
    st = stacked_claims(spark, data_dir).withColumn(
        "_part", F.when(F.col("is_train"), 0).otherwise(1)
    )
    cols = PR.string_columns(_claims(spark, data_dir))
    return E.first_appearance_codes(st, cols, ["_part", "id"])


def _one_hot_sql(drop_first: bool = False) -> str:
    return f"""
WITH d AS ({_DEDUP.format(t="claims_train")}),
long AS (SELECT id, u.column_name, u.value AS level
         FROM (SELECT id, {_unnest(ENCODED_STRING_COLUMNS, "{c}")} AS u FROM d)),
levels AS (SELECT column_name, level,
                  row_number() OVER (PARTITION BY column_name ORDER BY level) AS k
           FROM (SELECT DISTINCT column_name, level FROM long WHERE level IS NOT NULL))
SELECT l.id, v.column_name || '_' || v.level AS dummy_column,
       CASE WHEN l.level IS NOT DISTINCT FROM v.level THEN 1 ELSE 0 END AS value
FROM long l JOIN levels v ON v.column_name = l.column_name
{"WHERE v.k > 1" if drop_first else ""}
"""


ONE_HOT_SQL = _one_hot_sql()


def one_hot(
    spark: SparkSession, data_dir: str, drop_first: bool = False, dummy_na: bool = False
) -> DataFrame:
    """0/1 column per sorted level of each string column except v22 (long form)."""
    df = distinct_rows(_claims(spark, data_dir))
    levels = E.dummy_levels(df, ENCODED_STRING_COLUMNS, drop_first, dummy_na)
    return E.dummies_long(df, "id", ENCODED_STRING_COLUMNS, levels).drop("position")


def _dummy_encode_sql(signed: bool, position: bool) -> str:
    value = "2 * hit - 1" if signed else "hit"
    return f"""
WITH d AS ({_DEDUP.format(t="claims_train")}),
long AS (SELECT id, u.column_name, u.value AS level, u.ord
         FROM (SELECT id, unnest([{", ".join(f"struct_pack(column_name := '{c}', value := {c}, ord := {i})" for i, c in enumerate(ENCODED_STRING_COLUMNS))}]) AS u FROM d)),
nulls AS (SELECT column_name, max(ord) AS ord, bool_or(level IS NULL) AS has_null FROM long GROUP BY column_name),
levels AS (SELECT column_name, level,
                  row_number() OVER (PARTITION BY column_name ORDER BY level) AS k
           FROM (SELECT DISTINCT column_name, level FROM long WHERE level IS NOT NULL)),
kept AS (SELECT v.column_name, v.level,
                row_number() OVER (ORDER BY CASE WHEN n.has_null THEN 0 ELSE 1 END, n.ord, v.level) AS position
         FROM levels v JOIN nulls n USING (column_name)
         WHERE n.has_null OR v.k > 1),
hits AS (SELECT l.id, k.column_name || '_' || k.level AS dummy_column, k.position,
                CASE WHEN l.level IS NOT DISTINCT FROM k.level THEN 1 ELSE 0 END AS hit
         FROM long l JOIN kept k ON k.column_name = l.column_name)
SELECT id, dummy_column, {"CAST(position AS INTEGER) AS position, " if position else ""}CAST({value} AS INTEGER) AS value FROM hits
"""


DUMMY_ENCODE_SQL = _dummy_encode_sql(signed=False, position=True)
SIGNED_DUMMIES_SQL = _dummy_encode_sql(signed=True, position=False)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy columns: columns with nulls keep every level and come first, others drop one."""
    df = distinct_rows(_claims(spark, data_dir))
    levels = E.dummy_levels(df, ENCODED_STRING_COLUMNS, nulls_first=True)
    return E.dummies_long(df, "id", ENCODED_STRING_COLUMNS, levels)


def signed_dummies(
    spark: SparkSession, data_dir: str, exclude: Sequence[str] = HIGH_CARDINALITY
) -> DataFrame:
    """Dummy-encoded string columns (minus ``exclude``) mapped from 0/1 to -1/+1."""
    df = distinct_rows(_claims(spark, data_dir))
    cols = PR.string_columns(df, exclude)
    return E.dummies_long(df, "id", cols, E.dummy_levels(df, cols, nulls_first=True), signed=True).drop("position")


# --- profiles ----------------------------------------------------------------------

NULL_PROFILE_SQL = f"""
WITH long AS (SELECT u.column_name, u.value AS missing FROM
  (SELECT {_unnest(["id", "target", *CLAIMS_FEATURES], "({c} IS NULL{{nan}})")} AS u FROM claims_train))
SELECT column_name, CAST(sum(CASE WHEN missing THEN 1 ELSE 0 END) AS BIGINT) AS null_count,
       bool_or(missing) AS has_nulls,
       CAST((SELECT count(*) FROM claims_train) AS BIGINT) AS n_rows, {2 + len(CLAIMS_FEATURES)} AS n_columns
FROM long GROUP BY column_name
"""
NULL_PROFILE_SQL = NULL_PROFILE_SQL.replace("{nan}", "")
for _c in CLAIMS_NUMERIC_FEATURES:
    NULL_PROFILE_SQL = NULL_PROFILE_SQL.replace(
        f"value := ({_c} IS NULL)", f"value := ({_c} IS NULL OR isnan(CAST({_c} AS DOUBLE)))"
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claims column: nulls (NaN included) and the table's shape."""
    return PR.null_profile(_claims(spark, data_dir))


NUMERIC_RANGE_SQL = f"""
WITH long AS (SELECT u.value FROM (SELECT {_unnest(CLAIMS_NUMERIC_FEATURES, _clean("{c}"))} AS u FROM claims_train))
SELECT min(value) AS min_value, max(value) AS max_value FROM long
"""


def numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest numeric feature value over the whole claims table."""
    df = _claims(spark, data_dir)
    return PR.numeric_range(df, PR.numeric_columns(df, META))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the columns holding exactly one distinct value (NULL counts as a value)."""
    rows = []
    for table in ("bank_train", "claims_train"):
        df = read_table(spark, data_dir, table)
        rows += [(table, c) for c in PR.constant_columns(df, META)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def _constant_sql(table: str, cols: Sequence[str], numeric: set[str]) -> str:
    parts = ", ".join(
        f"struct_pack(column_name := '{c}', v := CAST({_clean(c) if c in numeric else c} AS VARCHAR))"
        for c in cols
    )
    return f"""
SELECT '{table}' AS table_name, u.column_name FROM (SELECT unnest([{parts}]) AS u FROM {table})
GROUP BY u.column_name
HAVING count(DISTINCT u.v) + max(CASE WHEN u.v IS NULL THEN 1 ELSE 0 END) = 1"""


DROP_CONSTANT_COLUMNS_SQL = (
    _constant_sql("bank_train", BANK_FEATURES, set(BANK_FEATURES))
    + "\nUNION ALL"
    + _constant_sql("claims_train", CLAIMS_FEATURES, set(CLAIMS_NUMERIC_FEATURES))
)


def approx_level_counts(
    spark: SparkSession, data_dir: str, column: str = "v22", k: int = 20
) -> DataFrame:
    """The k most frequent codes of a high-cardinality column over both claims files."""
    both = _claims(spark, data_dir, "claims_train").select(column).unionByName(
        _claims(spark, data_dir, "claims_test").select(column)
    )
    return PR.top_levels(both, column, k)


# --- stacking, alignment, guarded writes ------------------------------------------

STACK_TRAIN_TEST_SQL = """
SELECT id, true AS is_train, target, v22, v50 FROM claims_train
UNION ALL SELECT id, false, NULL, v22, v50 FROM claims_test
"""


def stack_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored train and test row in one table, matched by column name."""
    train = _claims(spark, data_dir, "claims_train")
    test = _claims(spark, data_dir, "claims_test")
    return stack(train, test).select("id", "is_train", "target", "v22", "v50")


def unstack(stacked: DataFrame, drop_test_target: bool = True) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts of a stacked table; the test part loses its empty target."""
    train = stacked.where(F.col("is_train")).drop("is_train")
    test = stacked.where(~F.col("is_train")).drop("is_train")
    if drop_test_target and "target" in test.columns:
        test = test.drop("target")
    return train, test


UNSTACK_TRAIN_TEST_SQL = """
SELECT 'train' AS part, id, target FROM claims_train
UNION ALL SELECT 'test', id, NULL FROM claims_test
"""


def unstack_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked claims table split back into its train and test parts."""
    train = _claims(spark, data_dir, "claims_train")
    test = _claims(spark, data_dir, "claims_test")
    tr, te = unstack(stack(train, test).select("id", "is_train", "target"))
    return tr.select(F.lit("train").alias("part"), "id", "target").unionByName(
        te.select(F.lit("test").alias("part"), "id", F.lit(None).cast("int").alias("target"))
    )


ALIGN_COLUMNS_SQL = """
WITH a AS (SELECT DISTINCT id, v50 FROM claims_train),
b AS (SELECT row_id AS id, p FROM model_scores WHERE model = 'logistic')
SELECT coalesce(a.id, b.id) AS id, a.v50, b.p FROM a FULL JOIN b ON a.id = b.id
"""


def align(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Put two column blocks side by side by key (full outer join), not by position."""
    return left.join(right, key, "full")


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A claims column beside stored member scores of the same rows, matched by id."""
    a = distinct_rows(_claims(spark, data_dir).select("id", "v50"))
    b = (
        read_table(spark, data_dir, "model_scores")
        .where(F.col("model") == "logistic")
        .select(F.col("row_id").alias("id"), "p")
    )
    return align(a, b).select("id", "v50", "p")


CHECKED_WRITE_SQL = f"""
WITH long AS (SELECT u.column_name, u.value AS missing FROM
  (SELECT {_unnest(["id", "target", *CLAIMS_FEATURES], "({c} IS NULL)")} AS u FROM claims_train))
SELECT column_name, CAST(sum(CASE WHEN missing THEN 1 ELSE 0 END) AS BIGINT) AS null_count
FROM long GROUP BY column_name HAVING sum(CASE WHEN missing THEN 1 ELSE 0 END) > 0
"""
for _c in CLAIMS_NUMERIC_FEATURES:
    CHECKED_WRITE_SQL = CHECKED_WRITE_SQL.replace(
        f"value := ({_c} IS NULL)", f"value := ({_c} IS NULL OR isnan(CAST({_c} AS DOUBLE)))"
    )


def checked_write(
    spark: SparkSession,
    data_dir: str,
    ignore: Sequence[str] = (),
    path: str = "claims_train_checked",
) -> DataFrame:
    """Write the claims table only if no non-ignored column holds a null.

    Returns the offending columns with their null counts: empty means the
    table was written (overwrite); otherwise nothing was written.
    """
    df = _claims(spark, data_dir)
    report = null_counts(df, ignore).where(F.col("null_count") > 0)
    rows = report.collect()
    if not rows:
        df.write.mode("overwrite").parquet(resolve_path(df, path))
    return spark.createDataFrame(
        [(r.column_name, r.null_count) for r in rows], "column_name string, null_count bigint"
    )


def write_or_refuse(df: DataFrame, path: str, ignore: Sequence[str] = ()) -> None:
    """Raise ``NullValuesError`` naming null-holding columns, else write with overwrite."""
    bad = {r.column_name: r.null_count for r in null_counts(df, ignore).where("null_count > 0").collect()}
    if bad:
        raise NullValuesError(bad)
    df.write.mode("overwrite").parquet(resolve_path(df, path))


__all__ = [
    "CLAIMS_FEATURES",
    "bank_schema",
    "claims_schema",
]


RANDOM_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT id FROM claims_train),
r AS (SELECT id, row_number() OVER (ORDER BY {u}, id) AS rk, count(*) OVER () AS n FROM d)
SELECT id, rk <= ceil(0.33 * n) AS is_test FROM r
""".replace("{u}", uniform_hash_sql(1, "id"))


def random_split(spark: SparkSession, data_dir: str, share: float = 0.33) -> DataFrame:
    """Repeatable unstratified holdout of the distinct labelled claims rows."""
    ids = _claims(spark, data_dir).select("id").distinct()
    return random_holdout(ids, "id", share, 1).select("id", "is_test")
