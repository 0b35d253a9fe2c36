"""Models on prepared bank rows."""

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from foldwise.operators.metrics import exact_auc
from foldwise.plans import models


@pytest.fixture(scope="module")
def bank(spark):
    return models.bank_rows(spark, sf_dir("0.1"))


def test_balanced_logistic_accuracy(bank):
    rows, features = bank
    scored = models._holdout_scores(rows, features, models.LOGISTIC_BALANCED, balanced=True)
    assert scored.count() == rows.where("holdout").count()
    assert exact_auc(scored, []).first().roc_auc >= 0.55


def test_grids_of_several_kinds(bank):
    rows, features = bank
    grids = [("logistic", {"C": [0.1, 1]}), ("random_forest", {"n_estimators": [3], "max_depth": [2, 4]})]
    trials = models.search_grids(rows.where("is_train AND NOT holdout"), features, "target", "id", grids, folds=2)
    assert trials.groupBy("params").count().where("count = 2").count() == 4
    assert set(models.grid_presets(grids)) == {row.params for row in trials.collect()}
    assert trials.agg(F.max("log_loss")).first()[0] < 0.69


def test_saved_forest_is_restored(spark, bank, tmp_path):
    rows, features = bank
    preset = models.C.Preset("random_forest", {"n_estimators": 3, "max_depth": 3})
    model, _ = models.C.fit(preset, rows.where("is_train"), features, "target")
    models.save_run(model, preset, {"ll": 0.2}, str(tmp_path))
    restored, record = models.load_run(spark, str(tmp_path))
    models.require_same_scores(model, restored, rows.where("NOT is_train"), features)
    assert record.first().params == {"n_estimators": "3", "max_depth": "3"}


def test_best_combination_is_reported(spark, small_dir, tmp_path):
    found = models.grid_search(spark, small_dir, [("logistic", {"C": [0.01, 1]})], str(tmp_path)).collect()
    assert [row.params for row in found] == ['{"C": 0.01}', '{"C": 1}']
    assert [row.best for row in found].count(True) == 1 and min(found, key=lambda row: row.mean_log_loss).best
