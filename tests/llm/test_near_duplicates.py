import random
import re

import numpy as np
import pytest

from foldwise.llm.near_duplicates import document_groups, near_duplicates, parity, prefix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(groups[find(i)])) for i, (doc, _) in enumerate(rows))


def got(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.random():.6f}"
    return " ".join(words)


@pytest.mark.parametrize("percent,n", [(85, 4), (80, 5)])
def test_matches_all_pairs(spark, percent, n):
    rng = random.Random(percent)
    base = [[f"w{rng.randrange(300)}" for _ in range(120)] for _ in range(6)]
    rows = [(i * 3 + 1, edited(rng, base[i % 6], rng.randrange(6))) for i in range(160)]
    rows += [(900 + i, " ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(1, 40)))) for i in range(40)]
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "One two"), (2004, "one  TWO"), (2005, "É a b"), (2006, "é a b")]
    rng.shuffle(rows)
    assert got(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n, percent)) == expected(rows, n, percent)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, node string, component_id int")
    assert near_duplicates(empty).collect() == []
    text = " ".join(map(str, range(30)))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (None, "other words", None), (7, "long " * 50_000, "c")]
    df = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, gram string"))
    assert sorted(((r.doc_id, r.component_id) for r in df.collect()), key=str) == [(1, 1), (1, 1), (7, 7), (None, 1), (None, None)]


def test_frequent_ngrams_lengthen_the_prefix():
    grams, words = np.arange(100, dtype=np.uint64) << np.uint64(50), np.arange(100)[::-1]
    for common in (0, 1, 1000):
        start, matches = prefix(grams, words, np.full(1 << 18, common, np.float32), 85)
        assert len(start) == 15 + matches and (matches == 8) == (common > 0)
        assert start.tolist() == grams[::-1][: len(start)].tolist()


def test_whole_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert got(document_groups(spark, small_dir)) == expected(rows, 4, 85)


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.concatenate([a[size // 10 :], rng.integers(0, 2**63, size // 7).astype(np.uint64)]))
        flipped = np.unpackbits((parity(a) ^ parity(b)).view(np.uint8)).sum()
        assert flipped <= len(np.setxor1d(a, b)) and flipped % 2 == len(np.setxor1d(a, b)) % 2


def test_texts_of_a_common_passage_and_few_own_words(spark):
    rng = random.Random(9)
    passage = [f"p{i}" for i in range(50)]
    rows = [(i, " ".join([*(f"own{rng.random()}" for _ in range(rng.randrange(1, 12))), *passage[: rng.randrange(20, 51)]])) for i in range(150)]
    assert got(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)) == expected(rows, 4, 85)
