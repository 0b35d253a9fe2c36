"""Logistic regression with an elastic-net penalty, fitted by Newton steps.

Each pass over the rows sums up the gradient and the matrix of second derivatives, of a
size that depends on the number of features alone.  The penalised quadratic problem that
they describe is then solved on the driver.  This takes some ten passes also where
features have very different scales or nearly repeat each other, and where methods
that only see the gradient need thousands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _known(features: str, missing: float) -> Column:
    """The features as an array with 0 for missing ones; NaN equals itself here."""
    return F.transform(vector_to_array(features), lambda x: F.when(x == missing, 0.0).otherwise(x))


def _derivatives(rows: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss, its gradient and second derivatives at ``beta`` over (x, y, w); the intercept comes last."""
    d = len(beta)
    upper = np.triu_indices(d)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + 1 + d + len(upper[0]))
        for batch in batches:
            y, w = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
            x = np.ones((len(y), d))
            x[:, :-1] = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(y), d - 1)
            margin = x @ beta
            p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            loss = np.logaddexp(0, margin) - y * margin
            curve = (x * (w * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x
            total += np.concatenate([[w.sum(), w @ loss], x.T @ (w * (p - y)), curve[upper]])
        yield pa.RecordBatch.from_pydict({"k": np.arange(len(total)), "v": total})

    sums = rows.mapInArrow(add_up, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros(1 + 1 + d + len(upper[0]))
    total[sums["k"]] = sums["v"]
    total /= max(total[0], 1e-300)
    curve = np.zeros((d, d))
    curve[upper] = total[2 + d :]
    return total[1], total[2 : 2 + d], curve + np.triu(curve, 1).T


def newton_step(beta: np.ndarray, gradient: np.ndarray, curve: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """The minimum of the quadratic through ``beta`` plus the penalties.

    With fixed signs the L1 penalty is linear, so the coefficients that aren't zero solve a
    linear system.  The search walks towards its solution, no further than the best point
    where some change their sign, and lets in one more coefficient at a time.
    """
    ridge = curve + np.diag(l2 + 1e-10 * np.diag(curve) + 1e-12)
    pull = curve @ beta - gradient

    def value(b: np.ndarray) -> float:
        return b @ ridge @ b / 2 - pull @ b + l1 @ np.abs(b)

    sign = np.sign(beta)
    for _ in range(20 * len(beta)):
        active = np.flatnonzero((sign != 0) | (l1 == 0))
        target = np.zeros(len(beta))
        target[active] = np.linalg.solve(ridge[np.ix_(active, active)], (pull - l1 * sign)[active])
        turned = active[(l1[active] > 0) & (target[active] * sign[active] < 0)]
        points = [target]
        for j in turned:
            share = beta[j] / (beta[j] - target[j])
            points.append(beta + share * (target - beta))
            points[-1][j] = 0.0
        beta = min(points, key=value)
        sign = np.sign(beta)
        if len(turned):
            continue
        slope = ridge @ beta - pull
        over = np.where(sign == 0, np.abs(slope) - l1, 0.0)
        over[l1 == 0] = 0.0
        j = int(np.argmax(over))
        if over[j] <= 1e-9 * (1 + l1[j]):
            break
        sign[j] = -np.sign(slope[j])
    return beta


class ElasticNetLogistic(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Minimises the weighted mean log loss plus ``regParam`` times the elastic-net penalty.

    ``elasticNetParam`` is the share of the L1 penalty.  The intercept is free, and features
    are taken as they are, but for ``missingValue``: it counts as 0, as a large fill value
    would outweigh all real ones in a sum.  The fit ends when a pass lowers the objective by
    less than ``tol`` of its value.
    """

    regParam = Param(Params._dummy(), "regParam", "strength of the penalty", TypeConverters.toFloat)
    elasticNetParam = Param(Params._dummy(), "elasticNetParam", "share of the L1 penalty", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "passes over the rows at most", TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "relative gain that ends the fit", TypeConverters.toFloat)
    featuresCol = Param(Params._dummy(), "featuresCol", "vector column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "0 or 1", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "weight of a row; empty for equal weights", TypeConverters.toString)

    missingValue = Param(Params._dummy(), "missingValue", "what stands for a missing feature", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, regParam=0.0, elasticNetParam=0.0, maxIter=100, tol=1e-7, featuresCol="features", labelCol="label", weightCol="", missingValue=float("nan")):
        super().__init__()
        self._set(regParam=regParam, elasticNetParam=elasticNetParam, maxIter=maxIter, tol=tol, featuresCol=featuresCol, labelCol=labelCol, weightCol=weightCol, missingValue=missingValue)

    def setFeaturesCol(self, value: str) -> ElasticNetLogistic:
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str) -> ElasticNetLogistic:
        return self._set(labelCol=value)

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        get = self.getOrDefault
        weight = F.col(get("weightCol")).cast("double") if get("weightCol") else F.lit(1.0)
        rows = dataset.select(_known(get("featuresCol"), get("missingValue")).alias("x"), F.col(get("labelCol")).cast("double").alias("y"), weight.alias("w")).persist()
        try:
            first = rows.select(F.size("x").alias("d")).first()
            penalised = np.append(np.ones(first.d if first else 0), 0.0) * get("regParam")
            l1, l2 = penalised * get("elasticNetParam"), penalised * (1 - get("elasticNetParam"))
            beta, best = np.zeros(len(penalised)), None
            for _ in range(get("maxIter")):
                loss, gradient, curve = _derivatives(rows, beta)
                value = loss + l1 @ np.abs(beta) + l2 @ beta**2 / 2
                if best and not value <= best[0]:
                    # The step went too far: try half of it.
                    if np.abs(beta - best[1]).max() <= 1e-9 * (1 + np.abs(beta).max()):
                        beta = best[1]
                        break
                    beta = (beta + best[1]) / 2
                    continue
                done = best and best[0] - value <= get("tol") * abs(best[0])
                best = (value, beta)
                if done:
                    break
                beta = newton_step(beta, gradient, curve, l1, l2)
            beta = best[1]
        finally:
            rows.unpersist()
        return LogisticModel(weights=beta[:-1].tolist(), constant=float(beta[-1]), featuresCol=get("featuresCol"), missingValue=get("missingValue"))


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted logistic model; adds ``probabilityCol``, a vector for classes 0 and 1."""

    weights = Param(Params._dummy(), "weights", "a coefficient per feature", TypeConverters.toListFloat)
    constant = Param(Params._dummy(), "constant", "intercept", TypeConverters.toFloat)
    featuresCol = Param(Params._dummy(), "featuresCol", "vector column", TypeConverters.toString)

    missingValue = Param(Params._dummy(), "missingValue", "what stands for a missing feature", TypeConverters.toFloat)

    probabilityCol = Param(Params._dummy(), "probabilityCol", "vector column to add", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, weights=(), constant=0.0, featuresCol="features", missingValue=float("nan"), probabilityCol="probability"):
        super().__init__()
        self._set(weights=list(weights), constant=constant, featuresCol=featuresCol, missingValue=missingValue, probabilityCol=probabilityCol)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault("weights"))

    @property
    def intercept(self) -> float:
        return self.getOrDefault("constant")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.array(*map(F.lit, self.getOrDefault("weights"))).cast("array<double>")
        terms = F.zip_with(_known(self.getOrDefault("featuresCol"), self.getOrDefault("missingValue")), weights, lambda x, w: x * w)
        p = 1 / (1 + F.exp(-F.aggregate(terms, F.lit(self.intercept), lambda total, term: total + term)))
        return dataset.withColumn(self.getOrDefault("probabilityCol"), array_to_vector(F.array(1 - p, p)))
