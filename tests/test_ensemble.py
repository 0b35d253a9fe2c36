import csv
import glob

import pytest

from foldwise.models import classifiers as C
from foldwise.operators.metrics import exact_auc
from foldwise.plans import models

FOREST = C.Preset("random_forest", {"n_estimators": 5, "min_samples_leaf": 1})
SMALL = {
    "logistic": models.LOGISTIC_L1,
    "boosted_cv": C.Preset("boosted", {"rounds": 2, "rate": 0.1, "max_depth": 2, "cv_stop": True}),
    "extra_trees": C.Preset("extra_trees", {"n_estimators": 3, "max_depth": 4}),
    "random_forest": C.Preset("random_forest", {"n_estimators": 3, "max_depth": 4}),
}


@pytest.fixture(scope="module")
def noise(spark):
    """Rows whose labels have nothing to do with their features."""
    return spark.range(600).selectExpr("id", "crc32(CAST(CAST(id AS STRING) AS BINARY)) % 2 AS target", *(f"sin(id * {k}) AS x{k}" for k in (1, 2, 3))).persist()


def test_claims_predictions(spark, data_dir, tmp_path):
    rows = {row.ID: row.PredictedProb for row in models.claims_predictions(spark, data_dir, str(tmp_path), SMALL).collect()}
    assert rows.keys() == {row.id for row in spark.read.parquet(f"{data_dir}/claims_test.parquet").select("id").collect()}
    assert all(0 <= p <= 1 for p in rows.values())
    metrics = spark.read.parquet(str(tmp_path / "holdout_metrics")).collect()
    assert {row.candidate for row in metrics} == {*SMALL, "average", "stack_logistic", "stack_extra_trees", "stack_boosted"}
    assert spark.read.parquet(str(tmp_path / "run")).first().model_type == min(metrics, key=lambda row: row.ll).candidate
    lines = [line for part in glob.glob(str(tmp_path / "submission" / "*.csv")) for line in csv.DictReader(open(part))]
    assert {int(line["ID"]): float(line["PredictedProb"]) for line in lines} == rows
