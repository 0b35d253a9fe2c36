import corpus_pipeline
from foldwise.llm.near_duplicates import near_duplicates


def test_each_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns, name
        assert docs.count() == docs.select("doc_id").distinct().count() <= before
        before = docs.count()
    assert near_duplicates(docs).filter("doc_id != component_id").count() == 0
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.select("doc_id").distinct().count() == before


def test_odd_documents(spark, small_dir):
    words = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join(words[i : i + 90]) + "\nThe same last line", "en", "s", 1, i, "x") for i in range(0, 300, 20)]
    rows += [rows[0], (None, rows[0][1], "en", "s", 1, 0, "x"), (1, None, None, None, None, None, None), (3, "", "en", "s", 0, 0, "x"), (5, "too short", None, "s", 9, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines int, gone string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small_dir).cache()
        assert docs.schema.names == before.schema.names, name
        assert stage(spark, before.limit(0), small_dir).count() == 0, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(range(0, 300, 20))
    assert kept[0].text.endswith("last line") and not kept[20].text.endswith("last line")
    assert all(r.n_chars == len(r.text) and r.n_lines == r.doc_id and r.gone == "x" for r in kept.values())
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, small_dir).collect()} == set(kept)
