import random
import re
from collections import Counter

import numpy as np

from foldwise.llm.quality import distance, document_quality, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def expected(doc, text):
    words = WORD.findall(text or "")
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return doc, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>") if text else 0, len(lines) - len(set(lines)), len(covered), failed


def got(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)


def test_statistics(spark):
    rows = [(1, None), (2, ""), (3, "a b c a b c"), (4, "A b c a b c\n\n x\n x\nx"), (5, "é 👍 %% | \x1c\x85 z " * 30), (5, "again"), (None, "w " * 40_000)]
    rows += [(10 + i, " ".join(f"w{i * j % 91}" for j in range(80))) for i in range(20)]
    df = spark.createDataFrame([(d, t, "x" if i % 2 else None) for i, (d, t) in enumerate(rows)], "doc_id long, text string, lang string").selectExpr("*", "1 as kept")
    assert got(judge(df)) == sorted((expected(*row) for row in rows), key=str)
    assert judge(df.limit(0)).collect() == []


def test_distance():
    p = np.array([[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]])
    assert np.allclose(distance(p, np.array([1.0, 0.0])) ** 2, [0, 0.311278, 1], atol=1e-6)


def test_whole_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    result = document_quality(spark, data_dir).cache()
    assert got(result) == sorted((expected(*row) for row in docs), key=str)
    good = spark.read.parquet(f"{data_dir}/labels.parquet").join(result.filter("not base_failed"), "doc_id")
    shares = {r.quality: r.share for r in good.selectExpr("quality", "int(kept) as k").groupBy("quality").avg("k").withColumnRenamed("avg(k)", "share").collect()}
    assert shares[1] > 0.98 and shares[0] < 0.5


def test_a_third_of_junk_does_not_shift_the_references(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left")
    rows = [(r.doc_id, r.lang, r.text, r.quality) for r in docs.collect()]
    passed = {r.doc_id for r in judge(docs).filter("not base_failed").collect()}
    good = {doc for doc, _, _, quality in rows if quality == 1 and doc in passed}
    junk = sorted((r for r in rows if r[3] == 0 and r[0] in passed), key=lambda r: r[0])
    draw = random.Random(5)
    # Made up for the test: copies of one junk text, and junk texts with their words in new orders.
    copies = [(-1 - i, *junk[0][1:]) for i in range(len(rows) // 2)]
    varied = [(-1 - i, lang, " ".join(draw.sample(text.split(), len(text.split()))), 0) for i in range(len(rows) // 2) for _, lang, text, _ in [junk[i % len(junk)]]]
    for added in (copies, varied):
        kept = {r.doc_id for r in judge(spark.createDataFrame(rows + added, "doc_id long, lang string, text string, quality int")).filter("kept").collect()}
        assert len(good & kept) > 0.98 * len(good)
        assert sum(doc in kept for doc, *_ in added) < 0.2 * len(added)
