import math
import re
from collections import Counter

import pyarrow.parquet as pq

from foldwise.llm import ranked_search as search
from foldwise.llm.ranked_search import benchmark_matches, ranked_search
from foldwise.session import Scratch


def terms(text):
    text = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))


def expected(docs, items, k=20):
    """All documents scored for each item, from the formula alone."""
    held = [(doc_id, found) for doc_id, text in docs if (found := terms(text))]
    n_docs, total = len(held), sum(found.total() for _, found in held)
    df = Counter(term for _, found in held for term in found)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, found in held:
            m = 75 + 25 * found.total() * n_docs // total
            weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1))) for term in terms(text) if term in found}
            score = sum(terms(text)[term] * w * (10**9 * found[term] // (1000 * found[term] + 12 * m)) for term, w in weights.items())
            scores += [(-score, doc_id)] if score > 0 else []
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def rows(found):
    return sorted(map(tuple, found.collect()), key=repr)


def test_equals_brute_force_on_documents(spark, small_dir):
    docs, items = ([tuple(row) for row in spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert rows(benchmark_matches(spark, small_dir)) == expected(docs, items)


def test_ties_odd_rows_and_many_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEM_TERMS", 2)
    docs = [(k, f"one two{k % 3} three", 1) for k in range(100, 900)] + [(7, "one two", 1), (8, None, 1), (9, "", 1), (10, "-- ?", 1), (11, "Élan ONE one " * 9000, 1)]
    items = [(1, "one two1 two1", 1), (1, "one two1 two1", 1), (2, "élan Élan", 1), (3, None, 1), (4, "unknown", 1), (None, "two2 three", 1), (1, "three", 1)]
    docs_table = spark.createDataFrame(docs + [(None, "one", 1)], "doc_id long, text string, score int")
    items_table = spark.createDataFrame(items, "item_id long, text string, rank int")
    assert rows(ranked_search(docs_table, items_table, 5)) == expected([x[:2] for x in docs], dict.fromkeys(x[:2] for x in items), 5)
    assert ranked_search(docs_table.limit(0), items_table).collect() == []
    assert ranked_search(docs_table, items_table.limit(0)).collect() == []


def test_few_rows_of_the_index_are_read_at_once(spark, monkeypatch):
    monkeypatch.setattr(search, "GROUP_ROWS", 8, raising=False)
    docs = spark.createDataFrame([(n, "word " * n) for n in range(1, 200)], "doc_id long, text string").coalesce(1)
    with Scratch(spark, "index-test") as tables:
        files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in search.build_index(tables, docs).rows.inputFiles()]
    groups = [file.row_group(k).num_rows for file in files for k in range(file.num_row_groups)]
    assert sum(groups) > 40 and max(groups) <= 8

