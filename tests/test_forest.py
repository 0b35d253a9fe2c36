import pytest

from foldwise.models import classifiers as C
from foldwise.models import forest


@pytest.mark.parametrize(("kind", "task_rows"), [("random_forest", 100), ("extra_trees", forest.TASK_ROWS)])
def test_scores_do_not_depend_on_partitions(spark, monkeypatch, kind, task_rows):
    monkeypatch.setattr(forest, "TASK_ROWS", task_rows)
    rows = spark.range(600).selectExpr("id", "CAST(sin(id) + sin(3 * id) / 2 > 0.2 AS INT) AS target", "sin(id) AS a", "sin(3 * id) AS b", "id % 5 AS c")
    preset = C.Preset(kind, {"n_estimators": 4, "max_features": 2})
    scores = []
    for n in (1, 5):
        model, _ = C.fit(preset, rows.repartition(n), ["a", "b", "c"], "target")
        scores.append(C.score(model, rows, ["a", "b", "c"], ["id", "target"]).orderBy("id").collect())
    assert scores[0] == scores[1]
    assert sum((row.p > 0.5) == row.target for row in scores[0]) > 570


def test_values_of_a_row_are_hashed_once_for_all_trees(spark, monkeypatch):
    written = []
    table = forest.Scratch.table

    def recorded(self, df, *args, **kwargs):
        written.append(df._jdf.queryExecution().optimizedPlan().toString())
        return table(self, df, *args, **kwargs)

    monkeypatch.setattr(forest.Scratch, "table", recorded)
    rows = spark.range(200).selectExpr("id", "CAST(id % 3 = 0 AS INT) AS target", "id % 3 AS a", "id % 5 AS b")
    C.fit(C.Preset("random_forest", {"n_estimators": 3}), rows, ["a", "b"], "target")
    assert sum(plan.count("features#") > 0 and "lambda" in plan for plan in written) == 0
    assert sum("xxhash64(" in plan and "features#" in plan for plan in written) == 1
