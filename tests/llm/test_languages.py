import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from foldwise.llm.languages import GRAM_BITS, document_languages, identify_languages, presence


def test_held_out_documents_are_told_apart(spark, data_dir):
    found = document_languages(spark, data_dir).filter("held_out")
    known = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    share, n = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150
    assert share >= 0.98


def test_presence_is_the_set_of_ngrams_of_a_text():
    texts = ["abab", "", None, "ç", "ba" * 900]
    rows = np.concatenate(list(presence(pa.array(texts)))) > 0
    for text, row in zip(texts, rows):
        data = (text or "").encode()
        for n in (1, 2, 3, 4):
            grams = {data[i : i + n] for i in range(len(data) - n + 1)}
            columns = {(int.from_bytes(gram, "little") * 0x9E3779B1 % 2**32) >> (32 - GRAM_BITS) for gram in grams}
            assert set(np.flatnonzero(row[(n - 1) << GRAM_BITS : n << GRAM_BITS])) == columns


def test_odd_rows(spark):
    # Made-up texts: one is copied so often that it holds most rows of its language.
    some = [(k, f"the {word} and that", "en", "x") for k, word in enumerate(["cat", "dog", "cow"] + ["hen"] * 50)]
    others = [(100 + k, f"der {word} und das", "de", "x") for k, word in enumerate(["Hund", "Ochse", "Vogel"])]
    odd = [(7, None, "en", "x"), (7, "12 + 3!", "de", "x"), (None, "DER HAHN UND DAS", None, "x"), (8, "", None, "x"), (None, "the ox and that " * 50000, None, "x")]
    docs = spark.createDataFrame(some + others + odd, "doc_id long, text string, lang string, score string")
    rows = identify_languages(docs, F.col("lang").isNotNull()).collect()
    assert len(rows) == docs.count()
    assert sorted(((r.doc_id or 0), r.lang_pred) for r in rows if r.doc_id is None or r.held_out or r.doc_id == 7 and r.lang_pred == "und") == [(0, "de"), (0, "en"), (7, "und"), (7, "und"), (8, "und")]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in identify_languages(docs, F.lit(None).cast("boolean")).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).collect() == []
