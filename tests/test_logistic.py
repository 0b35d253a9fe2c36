import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from foldwise.models.logistic import ElasticNetLogistic, LogisticModel


def sample(spark, n=400):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 4)) * [1, 5, 0.2, 1]
    # Two columns share a value for missing entries, so they nearly repeat each other.
    x[: n // 2, 2:] = -999
    y = rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 0.3 * x[:, 1])))
    rows = [(row.tolist(), int(label), 1.0 + k % 3) for k, (row, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "x array<double>, label int, w double").select(array_to_vector("x").alias("features"), "label", "w")


@pytest.mark.parametrize("l1,strength", [(0.0, 0.01), (1.0, 0.02), (0.3, 0.05)])
def test_finds_the_same_minimum(spark, l1, strength):
    rows = sample(spark)
    ours = ElasticNetLogistic(regParam=strength, elasticNetParam=l1, weightCol="w").fit(rows)
    theirs = LogisticRegression(regParam=strength, elasticNetParam=l1, weightCol="w", standardization=False, maxIter=2000, tol=1e-12).fit(rows)

    def objective(model):
        p = model.transform(rows).select("label", "w", vector_to_array("probability")[1].alias("p")).toPandas()
        loss = -np.where(p.label == 1, np.log(p.p), np.log(1 - p.p))
        beta = model.coefficients.toArray()
        return np.average(loss, weights=p.w) + strength * (l1 * np.abs(beta).sum() + (1 - l1) / 2 * (beta**2).sum())

    assert objective(ours) <= objective(theirs) + 1e-6


def test_saved_model_predicts_the_same(spark, tmp_path):
    rows = sample(spark)
    model = ElasticNetLogistic(regParam=0.01).fit(rows)
    model.write().overwrite().save(str(tmp_path / "model"))
    restored = LogisticModel.load(str(tmp_path / "model"))
    assert restored.transform(rows).select("probability").collect() == model.transform(rows).select("probability").collect()


def test_missing_values_count_as_the_mean(spark):
    rows = sample(spark)
    known = rows.select(array_to_vector(F.transform(vector_to_array("features"), lambda x: F.when(x == -999, 0.0).otherwise(x))).alias("features"), "label")
    ours, plain = ElasticNetLogistic(regParam=0.01, missingValue=-999.0).fit(rows), ElasticNetLogistic(regParam=0.01).fit(known)
    assert ours.coefficients.toArray() == pytest.approx(plain.coefficients.toArray(), abs=1e-6)
    assert ours.transform(rows).select("probability").first()[0].toArray() == pytest.approx(plain.transform(known).select("probability").first()[0].toArray(), abs=1e-6)


def test_no_rows_and_one_class(spark):
    rows = sample(spark, 20)
    assert ElasticNetLogistic().fit(rows.limit(0)).intercept == 0
    only = ElasticNetLogistic(regParam=0.1).fit(rows.where("label = 1"))
    assert only.transform(rows.where("label = 1")).select(F.min(vector_to_array("probability")[1])).first()[0] > 0.9
