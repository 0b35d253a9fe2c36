import hashlib
from collections import Counter

from foldwise.llm.line_runs import LineRuns, documents_without_shared_lines, drop_shared_lines
from foldwise.session import Scratch

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, min_chars=1):
    keys = [[line.strip(BLANKS).translate(LOWER) for line in (text or "").split("\n")] for _, text in rows]
    held = Counter(k for ks in keys for k in set(ks))
    out = []
    for (doc, text), ks in zip(rows, keys):
        kept = [line for line, k in zip((text or "").split("\n"), ks) if len(k) < min_chars or held[k] < min_docs]
        out.append((doc, "\n".join(kept), len(ks), len(ks) - len(kept)))
    return sorted(out)


def got(df):
    return sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect())


def test_matches_counts_in_memory(spark):
    rows = [(i, f"Menu \r\nÉtat {i % 3}\n\n only {i}\n" + "MENU\n" * (i % 2) + f"\x1cpart {i % 9}") for i in range(40)]
    rows += [(50, None), (51, ""), (52, "menu"), (53, "menu\n"), (54, "état 1"), (55, "x" * 300_000 + "\nmenu")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for min_docs, min_chars in ((10, 1), (2, 6), (5, 0)):
        assert got(drop_shared_lines(df, min_docs, min_chars)) == expected(rows, min_docs, min_chars)


def test_first_document_keeps_its_copy(spark):
    df = spark.createDataFrame([(i, f"same line\nown {i}") for i in range(5)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in drop_shared_lines(df, 3, keep_first=True).collect()}
    assert kept == {0: "same line\nown 0"} | {i: f"own {i}" for i in range(1, 5)}


def test_odd_tables(spark):
    rows = [(1, "a\nb", "k"), (1, "a\nb", None), (2, "a", "k"), (None, "a\nc", "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, gone string").selectExpr("*", "5 as n_lines", "1 as of_doc")
    out = drop_shared_lines(df, 3)
    assert {"gone", "of_doc"} <= set(out.columns)
    assert sorted((str(r.doc_id), r.text) for r in out.collect()) == [("1", "b"), ("1", "b"), ("2", ""), ("None", "a\nc")]
    assert drop_shared_lines(df.limit(0)).collect() == []


def test_runs_are_merged_by_level(spark):
    with Scratch(spark, "runs") as tables:
        runs = LineRuns(tables)
        for i in range(10):
            runs.add(spark.createDataFrame([(i, 7, 7), (i, i, 100)], "doc_id long, a long, b int"))
        assert [len(level) for level in runs.levels] == [1, 0, 1]
        assert [(r.a, r.n_docs, r.first_doc) for r in runs.frequent(10).collect()] == [(7, 10, 0)]


def test_whole_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    want = [(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, k in expected(rows, 10)]
    assert sorted(map(tuple, documents_without_shared_lines(spark, small_dir).collect())) == want
