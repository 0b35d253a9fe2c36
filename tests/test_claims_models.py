"""Models on prepared claims rows; the larger tables are needed to judge their accuracy."""

import pytest

from conftest import sf_dir
from foldwise.operators.metrics import exact_auc
from foldwise.plans import models


@pytest.fixture(scope="module")
def claims(spark):
    return models.claims_rows(spark, sf_dir("0.1"))


@pytest.mark.parametrize("preset", [models.ELASTIC_NET, models.LOGISTIC_L1, models.RANDOM_FOREST, models.EXTRA_TREES], ids=["elastic_net", "logistic", "random_forest", "extra_trees"])
def test_holdout_accuracy(claims, preset):
    rows, features = claims
    scored = models._holdout_scores(rows, features, preset).persist()
    assert scored.count() == scored.select("id").distinct().count() == rows.where("holdout").count()
    assert scored.where("p IS NULL OR p < 0 OR p > 1").isEmpty()
    assert exact_auc(scored, []).first().roc_auc >= 0.65
