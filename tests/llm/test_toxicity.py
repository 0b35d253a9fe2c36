import numpy as np

from foldwise.llm.toxicity import document_toxicity, fit, score


def auc(rows):
    ranked = sorted(rows)
    good = [i for i, (_, label) in enumerate(ranked) if label]
    return (sum(good) - len(good) * (len(good) - 1) / 2) / (len(good) * (len(ranked) - len(good)))


def test_only_telling_features_get_weights():
    rng = np.random.default_rng(1)
    examples = [(np.unique(np.append(rng.integers(10, 2000, 60), [0, *([5] if i % 4 == 0 else [])])), int(i % 4 == 0)) for i in range(600)]
    weights = fit(examples)
    assert weights[5] > 1 and np.count_nonzero(weights) < 300


def test_held_out_documents(spark, data_dir):
    data_dir = data_dir.replace("sf0.01", "sf0.1")
    result = document_toxicity(spark, data_dir).cache()
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    unseen = result.filter("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    assert auc([tuple(r) for r in unseen]) > 0.95
    assert result.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert result.filter("predicted != int(score >= 0.5) or score < 0 or score > 1").count() == 0


def test_odd_texts(spark):
    df = spark.createDataFrame([(1, None, 3), (1, "", 4), (None, "a " * 50_000, 5)], "doc_id long, text string, score int")
    assert [r.score for r in score(df, {0: -1.0}).collect()] == [1 / (1 + np.exp(1))] * 3
    assert score(df.limit(0), {}).collect() == []
