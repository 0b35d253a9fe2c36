"""Compare each contest's test file with its training file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.drift import column_drift
from foldwise.plans.claims import distinct_rows
from foldwise.sources.schemas import BANK_FEATURES, CLAIMS_NUMERIC_FEATURES, CLAIMS_STRING_COLUMNS
from foldwise.sources.tables import read_table

CONTESTS = ("claims", "bank")


def _values_sql(contest: str, columns: Sequence[str], kind: str) -> str:
    """Rows of (contest, side, feature, value) over both files, each id once."""
    cells = ", ".join(f"{{'feature': '{c}', 'value': CAST({c} AS {kind})}}" for c in columns)
    return " UNION ALL ".join(
        f"SELECT '{contest}' AS contest, '{side}' AS side, cell.feature, cell.value FROM"
        f" (SELECT unnest([{cells}]) AS cell FROM {contest}_{side} QUALIFY row_number() OVER (PARTITION BY id) = 1)"
        for side in ("train", "test")
    )


TRAIN_TEST_DRIFT_SQL = f"""
WITH numbers AS (
  SELECT contest, side, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM ({_values_sql("claims", CLAIMS_NUMERIC_FEATURES, "DOUBLE")} UNION ALL {_values_sql("bank", BANK_FEATURES, "DOUBLE")})),
texts AS ({_values_sql("claims", CLAIMS_STRING_COLUMNS, "VARCHAR")}),
nulls AS (
  SELECT contest, feature, avg(CAST(value IS NULL AS INT)) FILTER (side = 'test') - avg(CAST(value IS NULL AS INT)) FILTER (side = 'train') AS null_gap
  FROM (SELECT contest, side, feature, CAST(value AS VARCHAR) AS value FROM numbers UNION ALL SELECT * FROM texts) GROUP BY ALL),
number_levels AS (
  SELECT contest, feature, value, count(*) FILTER (side = 'train') AS a, count(*) FILTER (side = 'test') AS b
  FROM numbers WHERE value IS NOT NULL GROUP BY ALL),
text_levels AS (
  SELECT contest, feature, value, count(*) FILTER (side = 'train') AS a, count(*) FILTER (side = 'test') AS b
  FROM texts WHERE value IS NOT NULL GROUP BY ALL),
cumulated AS (
  SELECT contest, feature, sum(a) OVER upto / nullif(sum(a) OVER everything, 0) AS a, sum(b) OVER upto / nullif(sum(b) OVER everything, 0) AS b
  FROM number_levels WINDOW upto AS (PARTITION BY contest, feature ORDER BY value), everything AS (PARTITION BY contest, feature)),
shares AS (
  SELECT contest, feature, a / nullif(sum(a) OVER everything, 0) AS a, b / nullif(sum(b) OVER everything, 0) AS b
  FROM text_levels WINDOW everything AS (PARTITION BY contest, feature)),
drifts AS (
  SELECT contest, feature, max(abs(a - b)) AS drift, NULL AS unseen FROM cumulated GROUP BY ALL
  UNION ALL SELECT contest, feature, sum(abs(a - b)) / 2, sum(b) FILTER (a = 0) FROM shares GROUP BY ALL)
SELECT contest, feature, null_gap, drift, CASE WHEN drift IS NULL THEN NULL WHEN feature IN ({", ".join(f"'{c}'" for c in CLAIMS_STRING_COLUMNS)}) THEN coalesce(unseen, 0) END AS unseen
FROM nulls LEFT JOIN drifts USING (contest, feature)
"""


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contest and feature, how far the test file is from the training file.

    Local validation holds on the test rows only as far as these look alike; see
    ``column_drift`` for the measures.
    """
    found = []
    for contest in CONTESTS:
        train, test = (distinct_rows(read_table(spark, data_dir, f"{contest}_{side}")) for side in ("train", "test"))
        found.append(column_drift(train, test).select(F.lit(contest).alias("contest"), "*"))
    return found[0].unionByName(found[1])
