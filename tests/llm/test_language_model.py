import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm.language_model import WORD_SHARE, CountFilter, document_scores, middle, score_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, learned):
    texts = [[*WORD.findall((text or "").translate(LOWER)), None] for _, text in rows]
    used = [t for t, yes in zip(texts, learned) if yes]
    counts = Counter(w for t in used for w in t)
    pairs = Counter(p for t in used for p in zip([None, *t], t))
    pairs = {p: middle(int(math.log2(n))) for p, n in pairs.items()}
    after = Counter()
    for (v, _), n in pairs.items():
        after[v] += n
    n, v = sum(counts.values()), len(counts)
    out = []
    for (doc, _), t, yes in zip(rows, texts, learned):
        alone = [(counts[w] + 1) / (n + v + 1) for w in t]
        paired = [(1 - WORD_SHARE) * pairs.get(p, 0) / after[p[0]] + WORD_SHARE * a if p[0] in after else a for p, a in zip(zip([None, *t], t), alone)]
        out.append((doc, not yes, len(t), sum(w in counts for w in t), n, sum(map(math.log10, alone)), sum(map(math.log10, paired))))
    return out


def compare(df, want):
    got = sorted(map(tuple, df.collect()), key=str)
    for g, w in zip(got, sorted(want, key=str), strict=True):
        assert g[:5] == w[:5] and g[5:] == pytest.approx(w[5:], rel=1e-6)


def test_matches_counts_in_memory(spark, monkeypatch):
    rows = [(i, " ".join(f"W{i * j % 13}" for j in range(i))) for i in range(40)] + [(50, None), (51, ""), (52, "new words É é"), (None, "w1 w2"), (53, "w1 " * 30_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as words", "2 as row", "3 as held_out")
    learned = [doc is not None and doc % 3 > 0 for doc, _ in rows]
    want = expected(rows, learned)
    compare(score_documents(df, F.col("doc_id") % 3 > 0), want)
    monkeypatch.setattr("foldwise.llm.language_model.FREQUENT_WORDS", 4)
    rare = [(r.doc_id, r.n_known, round(r.base_score, 6)) for r in score_documents(df, F.col("doc_id") % 3 > 0).collect()]
    assert sorted(rare, key=str) == sorted(((w[0], w[3], round(w[5], 6)) for w in want), key=str)


def test_filter_size_and_frequent_words_do_not_change_scores(spark, monkeypatch):
    rows = [(i, " ".join(f"w{i * j % 31}" for j in range(60))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(rows, [i % 3 > 0 for i in range(40)])
    compare(score_documents(df, F.col("doc_id") % 3 > 0, filter_bits=8), want)
    monkeypatch.setattr("foldwise.llm.language_model.FREQUENT_WORDS", 4)
    compare(score_documents(df, F.col("doc_id") % 3 > 0), want)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert tuple(score_documents(df, F.lit(None)).first()) == (1, True, 3, 0, 0, 0.0, 0.0)
    assert score_documents(df.limit(0), F.lit(True)).collect() == []


def test_filter_returns_the_level():
    keys = np.random.default_rng(3).integers(0, 2**62, 5000).astype(np.uint64)
    levels = np.arange(5000) % 7 + 2
    kept = CountFilter.empty(1 << 20, 2)
    kept.add(keys[:4000], levels[:4000])
    assert (kept.counts(keys[:4000]) >= middle(levels[:4000])).all()
    assert (kept.counts(keys[:4000]) == middle(levels[:4000])).mean() > 0.99 and (kept.counts(keys[4000:]) == 0).mean() > 0.99


def test_word_pairs_help_on_unseen_documents(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    result = document_scores(spark, data_dir).cache()
    want = expected(rows, [zlib.crc32(str(doc).encode()) % 7 != 2 for doc, _ in rows])
    got = {r.doc_id: r for r in result.collect()}
    assert all((got[w[0]].held_out, got[w[0]].n_tokens, got[w[0]].n_known, got[w[0]].train_tokens) == w[1:5] and got[w[0]].base_score == pytest.approx(w[5], rel=1e-9) for w in want)
    unseen = result.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert unseen[1] > unseen[0]
