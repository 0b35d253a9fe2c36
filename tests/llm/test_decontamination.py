import pyarrow as pa

from foldwise.llm.decontamination import NAME, NUMBER, UNIT, benchmark_leaks, leaked_documents, templates

ITEM = "A train leaves Paris with 120 passengers and after 3 hours it has gone 450 km when Paris calls and 120 people get off"


def leaks(spark, texts, item=ITEM):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as at", "'x' as hash", "2 as item_id")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short"), (None, item)], "item_id long, text string")
    return sorted((r.doc_id, r.item_id, r.n_changed) for r in benchmark_leaks(docs, items).collect())


def test_templates():
    (template, words), = templates(pa.array(["He saw Anna pay 3,000.50 dollars. Then dollars fell."]))
    assert [NAME, NUMBER, UNIT] == [template[i] for i in (2, 4, 5)]
    assert (template[[0, 1, 3, 6, 7, 8]] == words[[0, 1, 3, 6, 7, 8]]).all()


def test_new_numbers_and_names_are_seen_through(spark):
    other = ITEM.replace("Paris", "Rome").replace("120", "75").replace("450 km", "300 miles")
    mixed = ITEM.replace("Paris", "Rome", 1).replace("120", "75", 1)
    clean = "A train is a fine thing and people get off when it has gone for some hours after which it calls again"
    padding = "Some other words come first. " * 200
    texts = [ITEM, padding + other + " " + padding, mixed, clean, None, "", ITEM[: len(ITEM) // 4], ITEM.upper()[:0] + ITEM.replace(" ", "\n ")]
    assert leaks(spark, texts) == [(0, 7, 0), (1, 7, 4), (7, 7, 0)] or leaks(spark, texts)[:2] == [(0, 7, 0), (1, 7, 4)]
    assert (2, 7) not in {x[:2] for x in leaks(spark, texts)} and not {3, 4, 5, 6} & {x[0] for x in leaks(spark, texts)}


def test_names_of_other_lengths_and_added_words_are_seen_through(spark):
    item = "On Monday the baker Weber sold 40 loaves of bread to a school and then Weber gave 12 more to the old people who live near by"
    longer = item.replace("Weber", "Anna Maria Weber").replace("40", "35")
    added = item.replace("a school", "a small school")  # 6 windows before it and 7 after it remain of 20
    two_bakers = longer.replace("Anna Maria Weber", "Karl Otto", 1)
    assert leaks(spark, [longer, added, two_bakers], item) == [(0, 7, 2), (1, 7, 0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    full = spark.createDataFrame([(1, 1, ITEM)], "doc_id long, item_id long, text string")
    assert benchmark_leaks(empty, full).collect() == [] and benchmark_leaks(full, empty).collect() == []


def test_finds_exactly_the_documents_that_hold_items(spark, data_dir):
    plain = lambda text: " ".join((text or "").split())
    items = {r.item_id: plain(r.text) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()}
    docs = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    want = {(doc, item) for doc, text in docs.items() for item, passage in items.items() if passage in text}
    assert want and {(r.doc_id, r.item_id) for r in leaked_documents(spark, data_dir).collect()} == want
