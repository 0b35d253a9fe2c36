"""Classifier presets on ``pyspark.ml`` and the fit-and-score helpers.

The presets carry the contest settings, re-expressed for MLlib:

* logistic: C is an inverse strength on the summed loss; the fit penalises
  the mean loss, so ``regParam = 1 / (C n)``.  No feature standardization.
* elastic net: log loss plus ``alpha`` (L1 share ``l1_ratio``) on the mean loss.
* SVM: an RBF kernel approximated by random Fourier features (Rahimi and
  Recht, 2007) feeding ``LinearSVC``; probabilities come from a logistic
  (Platt) calibration of the margin on the training rows.
* random forest / extra trees: entropy forests; MLlib caps depth at 30.
  Thresholds are chosen, not drawn, so extra trees are forests whose trees each see
  another part of the rows, without repeats.
* boosting: ``GBTClassifier`` with row and column sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import quote
from foldwise.models.forest import DeepForestClassifier
from foldwise.models.logistic import ElasticNetLogistic

MAX_DEPTH = 30
EXTRA_TREES_SHARE = 0.7
SEED = 1


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add the feature vector (features in the given order)."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def prob_one(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


@dataclass
class Preset:
    """A named classifier configuration."""

    kind: str
    params: dict = field(default_factory=dict)

    def estimator(self, n_rows: int, n_features: int, weight_col: str | None = None) -> Estimator:
        p = dict(self.params)
        if self.kind == "logistic":
            return ElasticNetLogistic(
                regParam=1.0 / (p.get("C", 0.1) * max(n_rows, 1)),
                elasticNetParam=1.0 if p.get("penalty", "l2") == "l1" else 0.0,
                weightCol=weight_col or "",
                missingValue=p.get("missing", float("nan")),
            )
        if self.kind == "elastic_net":
            return ElasticNetLogistic(
                regParam=p.get("alpha", 0.001),
                elasticNetParam=p.get("l1_ratio", 0.1),
                weightCol=weight_col or "",
                missingValue=p.get("missing", float("nan")),
            )
        if self.kind in ("random_forest", "extra_trees"):
            return DeepForestClassifier(
                numTrees=p.get("n_estimators", 30),
                impurity="entropy",
                featureSubsetStrategy=str(min(p.get("max_features", 50), n_features)),
                minInstancesPerNode=p.get("min_samples_leaf", 2),
                maxDepth=min(p.get("max_depth", MAX_DEPTH), MAX_DEPTH),
                bootstrap=self.kind == "random_forest",
                # Without random thresholds, trees that see all rows and features would be equal.
                subsamplingRate=1.0 if self.kind == "random_forest" else EXTRA_TREES_SHARE,
                seed=p.get("seed", SEED),
            )
        if self.kind == "boosted":
            gbt = GBTClassifier(
                maxIter=p.get("rounds", 20),
                stepSize=p.get("rate", 0.01),
                maxDepth=min(p.get("max_depth", 9), MAX_DEPTH),
                subsamplingRate=p.get("subsample", 0.96),
                featureSubsetStrategy=str(p.get("colsample", 0.45)),
                seed=p.get("seed", SEED),
            )
            if weight_col:
                gbt.setWeightCol(weight_col)
            return gbt
        raise ValueError(f"unknown model kind {self.kind}")


def fit(preset: Preset, train: DataFrame, features: Sequence[str], label: str,
        weight_col: str | None = None) -> tuple[Model, int]:
    """Fit a preset on assembled rows; returns (model, training rows)."""
    rows = assemble(train, features).withColumn("label", F.col(label).cast("double"))
    n = rows.count()
    est = preset.estimator(n, len(features), weight_col)
    est.setFeaturesCol("features").setLabelCol("label")
    return est.fit(rows), n


def score(model: Model, rows: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """(keep..., p) with p = P(class 1) for each row."""
    out = model.transform(assemble(rows, features))
    return out.select(*keep, prob_one().alias("p"))


# --- SVM with random Fourier features -------------------------------------------------


def fourier_features(
    df: DataFrame, features: Sequence[str], n_components: int = 100, gamma: float | None = None,
    seed: int = SEED, out: str = "features",
) -> DataFrame:
    """Random Fourier features approximating an RBF kernel exp(-gamma |x - y|^2).

    The projection matrix (features x components) is drawn from the seed and
    shipped with the task; each Arrow batch is projected with numpy.
    """
    d = len(features)
    gamma = gamma if gamma is not None else 1.0 / max(d, 1)
    rng = np.random.RandomState(seed)
    w = rng.normal(0.0, np.sqrt(2 * gamma), size=(d, n_components))
    b = rng.uniform(0, 2 * np.pi, size=n_components)
    scale = np.sqrt(2.0 / n_components)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(x: pd.Series) -> pd.Series:
        m = np.vstack(x.to_numpy())
        z = scale * np.cos(m @ w + b)
        return pd.Series(list(z))

    arr = F.array(*[F.col(quote(c)).cast("double") for c in features])
    return df.withColumn(out, array_to_vector(project(arr)))


def fit_svm(train: DataFrame, features: Sequence[str], label: str, C: float = 1e-4,
            max_iter: int = 1000, n_components: int = 100) -> tuple:
    """LinearSVC on Fourier features, calibrated by a logistic fit on its margin."""
    rows = fourier_features(train, features, n_components).withColumn(
        "label", F.col(label).cast("double")
    ).cache()
    n = rows.count()
    svc = LinearSVC(regParam=1.0 / (C * max(n, 1)), maxIter=max_iter, standardization=False)
    svm = svc.fit(rows)
    margins = svm.transform(rows).select(
        "label", array_to_vector(F.array(vector_to_array("rawPrediction")[1])).alias("margin")
    )
    platt = LogisticRegression(featuresCol="margin", regParam=0.0).fit(margins)
    rows.unpersist()
    return svm, platt, n_components


def score_svm(models: tuple, rows: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    svm, platt, n_components = models
    z = fourier_features(rows, features, n_components)
    m = svm.transform(z).withColumn(
        "margin", array_to_vector(F.array(vector_to_array("rawPrediction")[1]))
    ).drop("rawPrediction", "prediction", "probability")
    return platt.transform(m).select(*keep, prob_one().alias("p"))


