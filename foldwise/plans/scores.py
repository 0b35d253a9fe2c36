"""Jobs over stored member scores (one probability per row and member model):
per-model metrics, per-fold metrics and their summary, and the averaging
ensembles.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import clip_probability
from foldwise.operators import metrics as M
from foldwise.sources.tables import read_table

MEMBERS = ("logistic", "extra_trees", "random_forest", "boosted_cv")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").where(F.col("p").isNotNull())


_USED = "SELECT * FROM model_scores WHERE p IS NOT NULL"

ACCURACY_SQL = f"""
SELECT model, count(*) AS n, avg(CASE WHEN (p > 0.5)::INT = label THEN 1.0 ELSE 0.0 END) AS acc
FROM ({_USED}) GROUP BY model
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct class predictions (p > 0.5) per member model."""
    return _scores(spark, data_dir).groupBy("model").agg(*M.binary_metric_aggs()[:2])


CLASS_ACCURACY_SQL = f"""
SELECT model,
       avg(CASE WHEN label = 1 THEN CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END END) AS acc_1s,
       avg(CASE WHEN label = 0 THEN CASE WHEN p <= 0.5 THEN 1.0 ELSE 0.0 END END) AS acc_0s
FROM ({_USED}) GROUP BY model
"""


def class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy within each true class per member model."""
    a = M.binary_metric_aggs()
    return _scores(spark, data_dir).groupBy("model").agg(a[2], a[3])


LOG_LOSS_SQL = f"""
SELECT model,
       avg(CASE WHEN label = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15))
                ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END) AS ll
FROM ({_USED}) GROUP BY model
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped negative log-likelihood per member model."""
    return _scores(spark, data_dir).groupBy("model").agg(M.binary_metric_aggs()[4])


# Mann-Whitney form: mean rank of positives with ties at their mid rank.
_AUC_CTE = """
ranked AS (
  SELECT {g}, label,
         rank() OVER (PARTITION BY {g} ORDER BY p)
           + (count(*) OVER (PARTITION BY {g}, p) - 1) / 2.0 AS r
  FROM (SELECT * FROM model_scores WHERE p IS NOT NULL)),
auc AS (
  SELECT {g},
         CASE WHEN sum(label) = 0 OR sum(1 - label) = 0 THEN NULL
              ELSE (sum(CASE WHEN label = 1 THEN r ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
                   / (sum(label) * sum(1 - label)) END AS roc_auc
  FROM ranked GROUP BY {g})
"""

ROC_AUC_SQL = "WITH " + _AUC_CTE.format(g="model") + "SELECT model, roc_auc FROM auc"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per member model, ties counting half."""
    return M.exact_auc(_scores(spark, data_dir), ["model"])


MEAN_PREDICTION_SQL = f"SELECT model, avg(p) AS avg_p FROM ({_USED}) GROUP BY model"


def mean_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average predicted P(class 1) per member model."""
    return _scores(spark, data_dir).groupBy("model").agg(F.avg("p").alias("avg_p"))


_BY_FOLD = (
    "WITH "
    + _AUC_CTE.format(g="model, fold")
    + """,
simple AS (
  SELECT model, fold,
         avg(CASE WHEN (p > 0.5)::INT = label THEN 1.0 ELSE 0.0 END) AS acc,
         avg(CASE WHEN label = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15))
                  ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END) AS ll,
         avg(p) AS avg_p,
         avg(CASE WHEN label = 1 THEN CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END END) AS acc_1s,
         avg(CASE WHEN label = 0 THEN CASE WHEN p <= 0.5 THEN 1.0 ELSE 0.0 END END) AS acc_0s
  FROM (SELECT * FROM model_scores WHERE p IS NOT NULL) GROUP BY model, fold),
by_fold AS (
  SELECT s.model, s.fold, s.acc, s.ll, a.roc_auc, s.avg_p, s.acc_1s, s.acc_0s
  FROM simple s JOIN auc a USING (model, fold))
"""
)

SCORE_METRICS_BY_FOLD_SQL = _BY_FOLD + "SELECT * FROM by_fold"


def score_metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six metrics per member model and fold."""
    m = M.binary_metrics(_scores(spark, data_dir), ["model", "fold"])
    return m.select("model", "fold", "acc", "ll", "roc_auc", "avg_p", "acc_1s", "acc_0s")


FOLD_SUMMARY_SQL = (
    _BY_FOLD
    + """
SELECT model, avg(acc) AS acc, 2 * stddev_pop(acc) AS acc_2sd, avg(ll) AS ll,
       2 * stddev_pop(ll) AS ll_2sd, avg(roc_auc) AS roc_auc, 2 * stddev_pop(roc_auc) AS roc_auc_2sd,
       avg(acc_1s) AS acc_1s, avg(acc_0s) AS acc_0s, avg(avg_p) AS avg_p
FROM by_fold GROUP BY model
"""
)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member model: fold means of the six metrics and twice their population spread."""
    per_fold = M.binary_metrics(_scores(spark, data_dir), ["model", "fold"])
    return M.fold_summary(per_fold, ["model"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per member model from a bounded histogram of scores."""
    return M.approx_auc(_scores(spark, data_dir), ["model"]).select("model", "n", "approx_auc")


def weighted_average_scores(
    scores: DataFrame, weights: dict[str, float] | None = None
) -> DataFrame:
    """(row_id, label, p_avg): weighted mean of member probabilities per row.

    Members without a weight are ignored; a row missing any weighted
    member's probability gets NULL.  One grouped pass over the long scores.
    """
    weights = dict(weights or {m: 1.0 for m in MEMBERS})
    w = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    weighted = scores.where(F.col("model").isin(list(weights))).withColumn(
        "_w", F.element_at(w, F.col("model"))
    )
    agg = weighted.groupBy("row_id").agg(
        F.first("label").alias("label"),
        F.sum(F.col("_w") * F.col("p")).alias("_num"),
        F.sum(F.when(F.col("p").isNotNull(), F.col("_w"))).alias("_den"),
        F.count("p").alias("_present"),
    )
    return agg.select(
        "row_id",
        "label",
        F.when(F.col("_present") == len(weights), F.col("_num") / F.col("_den")).alias("p_avg"),
    )


WEIGHTED_AVERAGE_SQL = """
SELECT row_id, first(label) AS label,
       CASE WHEN count(p) = 4 THEN sum(p) / 4.0 END AS p_avg
FROM model_scores WHERE model IN ('logistic', 'extra_trees', 'random_forest', 'boosted_cv')
GROUP BY row_id
"""


def weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean of the four members' probabilities per row."""
    return weighted_average_scores(read_table(spark, data_dir, "model_scores"))


WEIGHTED_VOTE_SQL = """
SELECT row_id, label, CASE WHEN p_avg IS NULL THEN NULL WHEN p_avg > 0.5 THEN 1 ELSE 0 END AS vote
FROM (""" + WEIGHTED_AVERAGE_SQL + ")"


def weighted_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class with the larger weighted mean probability per row; ties go to class 0."""
    avg = weighted_average_scores(read_table(spark, data_dir, "model_scores"))
    return avg.select(
        "row_id", "label", F.when(F.col("p_avg").isNotNull(), M.predicted_class(F.col("p_avg"))).alias("vote")
    )


def best_blend(rows: DataFrame, members: list[str], label: str = "label", tolerance: float = 5e-7, max_passes: int = 200) -> np.ndarray:
    """Weights of ``members`` (probability columns) whose weighted mean has the lowest log loss.

    Each pass sums the slope and curvature of the loss over all rows, and a small
    problem on the driver gives the next weights.  The loss is convex: it is within
    ``tolerance`` of the lowest once no member's slope promises more.
    """
    hit = [F.when(F.col(label) == 1, F.col(m)).otherwise(1 - F.col(m)).alias(f"q{i}") for i, m in enumerate(members)]
    rows = rows.select(*hit).persist()
    n, k = rows.count(), len(members)
    weights = np.full(k, 1 / k)
    for _ in range(max_passes if n else 0):
        blend = reduce(Column.__add__, [F.lit(float(w)) * F.col(f"q{i}") for i, w in enumerate(weights)])
        share = [F.when(blend > 0, F.col(f"q{i}") / blend).otherwise(0.0) for i in range(k)]
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        sums = np.array(rows.agg(*map(F.sum, share), *[F.sum(share[i] * share[j]) for i, j in pairs]).first(), float) / n
        slope, curve = sums[:k], np.zeros((k, k))
        for (i, j), value in zip(pairs, sums[k:]):
            curve[i, j] = curve[j, i] = value
        if slope.max() - slope @ weights <= tolerance:
            break
        # The quadratic model of the loss on the simplex, by multiplicative steps.
        step = weights.copy()
        for _ in range(5000):
            gain = 2 * slope - curve @ step
            step = step * np.exp(0.5 * (gain - gain.max()) / max(1.0, np.abs(curve).max()))
            step = np.maximum(step / step.sum(), 1e-12)
        weights = (weights + 3 * step) / 4
    rows.unpersist()
    return weights / weights.sum()


def blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member weights with the lowest log loss of the blend, beside each member's own loss."""
    scores = _scores(spark, data_dir).where(F.col("p").isNotNull() & ~F.isnan("p"))
    members = sorted(r.model for r in scores.select("model").distinct().collect())
    wide = scores.groupBy("row_id").pivot("model", members).agg(F.first("p"))
    wide = wide.join(scores.groupBy("row_id").agg(F.first("label").alias("label")), "row_id").dropna()
    weights = best_blend(wide, members)
    blend = reduce(Column.__add__, [F.lit(float(w)) * F.col(m) for w, m in zip(weights, members)])
    named = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(float(w)).alias("weight"), F.col(m).alias("p")) for w, m in zip(weights, members)])
    long = wide.select("label", blend.alias("blend"), F.explode(named).alias("m"))

    def loss(p: Column) -> Column:
        clipped = clip_probability(p)
        return F.avg(F.when(F.col("label") == 1, -F.log(clipped)).otherwise(-F.log(1 - clipped)))

    return long.groupBy(F.col("m.model").alias("model"), F.col("m.weight").alias("weight")).agg(loss(F.col("m.p")).alias("ll"), loss(F.col("blend")).alias("blend_ll"))
