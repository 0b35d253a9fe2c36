"""A ten-class classifier on grey image pixels, trained by epochs with early stopping.

Pixels are averaged over square blocks, which keeps what tells the classes apart and
leaves a network small enough for many fits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.operators.ensembles import N_CLASSES
from foldwise.operators.metrics import multiclass_metrics

SIDE = 64
BLOCK = 8
HIDDEN = 24
MAX_EPOCHS = 50
PATIENCE = 3
STEPS_PER_EPOCH = 8
BATCH = 64


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def block_means(pixels: pd.Series) -> pd.Series:
    """Means over BLOCK x BLOCK squares of a SIDE x SIDE image, centred on the image's own mean."""
    n = SIDE // BLOCK
    means = [np.reshape(p, (n, BLOCK, n, BLOCK)).mean((1, 3)).ravel() for p in pixels]
    return pd.Series([(m - m.mean()) * 4 for m in means])


def features(images: DataFrame) -> DataFrame:
    """``images`` with their pixels replaced by a feature vector."""
    return images.withColumn("features", array_to_vector(block_means("pixels"))).drop("pixels")


@dataclass
class Fit:
    """The weights of the best epoch and the validation metrics of every epoch."""

    model: MultilayerPerceptronClassificationModel
    best_epoch: int = 0
    epochs: list[tuple[int, float, float]] = field(default_factory=list)


def classify(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probs``, ten class probabilities."""
    out = model.transform(rows).withColumn("probs", vector_to_array("probability"))
    return out.drop("features", "rawPrediction", "probability", "prediction")


def train(fitting: DataFrame, held_out: DataFrame, start: np.ndarray | None = None, max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE) -> Fit:
    """Fit on (features, label) rows until the held-out loss stops falling.

    An epoch is ``STEPS_PER_EPOCH`` optimizer steps from the last epoch's weights.
    Training ends at the (patience + 1)-th epoch in a row without improvement.
    """
    network = MultilayerPerceptronClassifier(layers=[(SIDE // BLOCK) ** 2, HIDDEN, N_CLASSES], maxIter=STEPS_PER_EPOCH, blockSize=BATCH, seed=1)
    rows = fitting.select("features", F.col("label").cast("double").alias("label"))
    best, epochs, lowest = None, [], float("inf")
    for epoch in range(1, max_epochs + 1):
        if start is not None:
            network.setInitialWeights(start)
        model = network.fit(rows)
        start = model.weights
        found = multiclass_metrics(classify(model, held_out)).first()
        epochs.append((epoch, found.cross_entropy, found.accuracy))
        if found.cross_entropy is not None and found.cross_entropy < lowest:
            lowest, best = found.cross_entropy, Fit(model, epoch)
        elif epoch - (best.best_epoch if best else 0) > patience:
            break
    best = best or Fit(model, epoch)
    best.epochs = epochs
    return best
