import re
from zlib import crc32

from foldwise.llm.spelling_variants import document_spellings, near_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def shortened(word):
    """The word, and what is left of it without one of its letters; near words have one of these in common."""
    return {word, *(word[:i] + word[i + 1 :] for i in range(len(word)))}


def expected(docs):
    """The result by comparing all words that can be near."""
    counts = {}
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            draw = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if draw % 31 == 0:
                run = run[: draw % len(run)] + run[draw % len(run) + 1 :]
            counts[run] = counts.get(run, 0) + 1
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    rows, having = {}, {}
    for word in counts:
        for rest in shortened(word):
            having.setdefault(rest, []).append(word)
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in {x for rest in shortened(word) for x in having[rest]} if near(word, other))
        usual = others and -others[0][0] >= 10 * n
        rows[word] = (others[0][1] if usual else None, n, len(others), -others[0][0] if usual else None)
    result = set()
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        result.add((word, form, root, *rest))
    return result


def test_equals_brute_force_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = document_spellings(spark, small_dir).collect()
    assert len(rows) == len({row.word for row in rows})
    assert set(map(tuple, rows)) == expected(map(tuple, docs))


def test_words_of_few_letters_have_all_their_neighbours(spark):
    # Made-up words of two letters have many near ones, and many ways to align them.
    words = [f"{k:0{length}b}".replace("0", "a").replace("1", "ÿ") for length in (7, 8, 9) for k in range(2**length)]
    found = near_words(spark.createDataFrame([(word, k) for k, word in enumerate(words)], "word string, n long"), 7)
    rows = {row.word: (row.n_near, row.form, row.form_n) for row in found.collect()}
    for word in words[::7]:
        others = [k for k, other in enumerate(words) if near(word, other)]
        assert rows[word] == (len(others), words[max(others)], max(others))


def test_many_words_with_two_common_parts(spark):
    # Made-up words with two endings; each ending has more words than one block holds.
    letters = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèé"
    words = [f"{x}{y}bcde{last}" for last in "fg" for x in letters for y in letters]
    found = near_words(spark.createDataFrame([(word, k) for k, word in enumerate(words)], "word string, n long"), 7)
    rows = {row.word: (row.n_near, row.form, row.form_n) for row in found.collect()}
    for word in words[::37]:
        others = [k for k, other in enumerate(words) if near(word, other)]
        assert rows[word] == (len(others), words[max(others)], max(others))


def test_chains_and_odd_rows(spark):
    text = "abcdefgh " * 400 + "Abcdefgx " * 30 + "abcdefyx×abc " * 2 + "short short " + "z" * 900 + " " + "z" * 900
    rows = [(1, text, "x"), (None, None, "x"), (None, "abcdefgh", "x"), (3, "", "x"), (1, "abcdefgh", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    assert set(map(tuple, spelling_variants(docs).collect())) == expected([row[:2] for row in rows])
    assert spelling_variants(docs.limit(0)).collect() == []
