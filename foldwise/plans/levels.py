"""Jobs over the text codes of the claims files: what each level says about the target,
and where the member models go wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import LOG_LOSS_EPS, clip_probability
from foldwise.operators.encode import to_long
from foldwise.operators.profile import string_columns
from foldwise.plans.claims import distinct_rows
from foldwise.sources.schemas import CLAIMS_STRING_COLUMNS
from foldwise.sources.tables import read_table

PRIOR_WEIGHT = 10.0
NO_FOLD = -1

_CELLS_SQL = f"unnest([{', '.join(f'''{{'column_name': '{c}', 'level': {c}}}''' for c in CLAIMS_STRING_COLUMNS)}]) AS cell"

TARGET_ENCODE_SQL = f"""
WITH folds AS (SELECT row_id, min(fold) AS fold FROM model_scores GROUP BY row_id),
train AS (
  SELECT id, target, coalesce(fold, {NO_FOLD}) AS fold, cell.column_name, cell.level
  FROM (SELECT DISTINCT id, target, {_CELLS_SQL} FROM claims_train) LEFT JOIN folds ON row_id = id),
test AS (SELECT DISTINCT id, cell.column_name, cell.level FROM (SELECT id, {_CELLS_SQL} FROM claims_test)),
overall AS (SELECT column_name, fold, count(*) AS n, sum(target) AS s FROM train GROUP BY ALL),
held AS (SELECT column_name, level, fold, count(*) AS n, sum(target) AS s FROM train GROUP BY ALL),
rows AS (SELECT id, true AS is_train, column_name, level, fold FROM train UNION ALL SELECT id, false, column_name, level, NULL FROM test),
known AS (
  SELECT r.id, r.is_train, r.column_name,
         (SELECT sum(s) / sum(n) FROM overall o WHERE o.column_name = r.column_name AND o.fold IS DISTINCT FROM r.fold) AS m,
         (SELECT coalesce(sum(n), 0) FROM held h WHERE h.column_name = r.column_name AND h.level IS NOT DISTINCT FROM r.level AND h.fold IS DISTINCT FROM r.fold) AS n,
         (SELECT coalesce(sum(s), 0) FROM held h WHERE h.column_name = r.column_name AND h.level IS NOT DISTINCT FROM r.level AND h.fold IS DISTINCT FROM r.fold) AS s
  FROM rows r)
SELECT id, is_train, column_name, (s + {PRIOR_WEIGHT} * m) / (n + {PRIOR_WEIGHT}) AS value FROM known
"""


def encode_targets(train: DataFrame, test: DataFrame, columns: list[str], weight: float = PRIOR_WEIGHT) -> DataFrame:
    """The smoothed target mean of each row's levels, as (id, is_train, column_name, value).

    ``train`` has id, target, fold and ``columns``, and ``test`` has id and ``columns``.  A
    training row learns from the other folds only, so never from its own target, and a test row
    from all of ``train``.  The mean over these rows counts as ``weight`` further rows
    of the level, so rare levels stay near it and unseen ones get it.  Null is a level.
    """
    # Nulls have no place in a join key.
    level = [F.col("level").isNull().alias("none"), F.coalesce("level", F.lit("")).alias("level")]
    cells = to_long(train.select("id", "target", "fold", *columns), ["id", "target", "fold"], columns, "column_name", "level").select("id", "target", "fold", "column_name", *level)
    keys = ["column_name", "none", "level"]
    sums = cells.groupBy(*keys, "fold").agg(F.count("*").alias("n"), F.sum("target").alias("s"))
    by_level = Window.partitionBy(*keys)
    others = sums.select(*keys, "fold", *((F.sum(c).over(by_level) - F.col(c)).alias(c) for c in ("n", "s")))
    everywhere = sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    # One row per fold.
    folds = train.groupBy("fold").agg(F.count("*").alias("n"), F.sum("target").alias("s"))
    total = folds.agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    means = folds.crossJoin(total).select("fold", F.try_divide(F.col("all_s") - F.col("s"), F.col("all_n") - F.col("n")).alias("m"))
    n, s = (F.coalesce(c, F.lit(0)) for c in ("n", "s"))
    value = ((s + weight * F.col("m")) / (n + weight)).alias("value")
    learned = cells.join(others, [*keys, "fold"]).join(F.broadcast(means), "fold").select("id", F.lit(True).alias("is_train"), "column_name", value)
    asked = to_long(test.select("id", *columns), ["id"], columns, "column_name", "level").select("id", "column_name", *level)
    mean = F.broadcast(total.select(F.try_divide("all_s", "all_n").alias("m")))
    return learned.unionByName(asked.join(everywhere, keys, "left").crossJoin(mean).select("id", F.lit(False).alias("is_train"), "column_name", value))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text code of the claims files as the target mean of its level, by the folds of the stored scores."""
    train, test = (distinct_rows(read_table(spark, data_dir, f"claims_{side}")) for side in ("train", "test"))
    folds = read_table(spark, data_dir, "model_scores").groupBy(F.col("row_id").alias("id")).agg(F.min("fold").alias("fold"))
    train = train.join(folds, "id", "left").withColumn("fold", F.coalesce("fold", F.lit(NO_FOLD)))
    return encode_targets(train, test, string_columns(test))


ERROR_SLICES_SQL = f"""
WITH claims AS (SELECT DISTINCT id, cell.column_name, cell.level FROM (SELECT id, {_CELLS_SQL} FROM claims_train)),
scores AS (
  SELECT model, row_id, label, p, -ln(CASE WHEN label = 1 THEN q ELSE 1 - q END) AS loss
  FROM (SELECT *, least(greatest(p, {LOG_LOSS_EPS!r}), 1 - {LOG_LOSS_EPS!r}) AS q FROM model_scores WHERE p IS NOT NULL AND NOT isnan(p)))
SELECT model, column_name, level, count(*) AS n, avg(label) AS rate, avg(p) AS avg_p, avg(loss) AS ll,
       sum(loss) / sum(sum(loss)) OVER (PARTITION BY model, column_name) AS loss_share
FROM scores JOIN claims ON id = row_id GROUP BY model, column_name, level
"""


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's log loss by every level of every text column, and the level's share of its total loss.

    Scores without a probability or without a claim don't count.  A null is a level.
    """
    claims = distinct_rows(read_table(spark, data_dir, "claims_train"))
    columns = string_columns(claims)
    q = clip_probability(F.col("p"))
    scores = read_table(spark, data_dir, "model_scores").where("p IS NOT NULL AND NOT isnan(p)")
    scores = scores.select("model", F.col("row_id").alias("id"), "label", "p", (-F.log(F.when(F.col("label") == 1, q).otherwise(1 - q))).alias("loss"))
    cells = to_long(scores.join(claims.select("id", *columns), "id").drop("id"), ["model", "label", "p", "loss"], columns, "column_name", "level")
    slices = cells.groupBy("model", "column_name", "level").agg(F.count("*").alias("n"), F.avg("label").alias("rate"), F.avg("p").alias("avg_p"), F.avg("loss").alias("ll"), F.sum("loss").alias("loss"))
    # One row per model and column.
    totals = slices.groupBy("model", "column_name").agg(F.sum("loss").alias("total"))
    share = F.try_divide("loss", "total").alias("loss_share")
    return slices.join(F.broadcast(totals), ["model", "column_name"]).select("model", "column_name", "level", "n", "rate", "avg_p", "ll", share)
