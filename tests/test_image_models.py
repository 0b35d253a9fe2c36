from foldwise.plans import image_models as IM


def test_held_out_subjects_are_recognised(spark, data_dir, tmp_path):
    out = IM.image_classifier(spark, data_dir, str(tmp_path / "one")).collect()
    assert out and all(abs(sum(r.probs) - 1) < 1e-6 and len(r.probs) == 10 for r in out)
    hits = [max(range(10), key=lambda k: r.probs[k]) == r.label for r in out]
    assert sum(hits) >= 0.3 * len(hits)
    assert spark.read.parquet(str(tmp_path / "one" / "log")).count() > 0


def test_fold_models_are_averaged(spark, data_dir, tmp_path):
    rows, test = IM.image_rows(spark, data_dir)
    got = IM.image_predictions(spark, data_dir, str(tmp_path / "folds")).collect()
    assert len(got) == test.count()
    assert all(abs(sum(tuple(r)[1:]) - 1) < 1e-6 for r in got)
    folds = spark.read.parquet(str(tmp_path / "folds" / "folds")).collect()
    assert sum(r.n for r in folds) == rows.count()
    assert sum(r.subjects for r in folds) == rows.select("subject").distinct().count()
    assert sum(r.accuracy for r in folds) / len(folds) >= 0.3 and not any(r.leaking for r in folds)


def test_warm_starts_are_marked_as_leaking(spark, data_dir, tmp_path):
    got = IM.warm_start_average(spark, data_dir, str(tmp_path)).collect()
    assert all(abs(sum(r.probs) - 1) < 1e-6 for r in got)
    assert all(r.leaking for r in spark.read.parquet(str(tmp_path / "folds")).collect())


def test_epochs_read_written_rows(spark, small_dir, tmp_path, monkeypatch):
    plans, train = [], IM.IC.train

    def watched(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().toString())
        return train(rows, *args, max_epochs=1, **kwargs)

    monkeypatch.setattr(IM.IC, "train", watched)
    IM.fold_models(spark, IM.image_rows(spark, small_dir)[0], str(tmp_path))
    assert plans and not any("Join" in plan for plan in plans)
