import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from foldwise.llm.packing import pack_documents, packed_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(pieces, rows, tokenizer_file, length):
    """Every document's ids come back from its pieces, and sequences have no gap."""
    encoder = Tokenizer.from_file(tokenizer_file)
    want = sorted([*encoder.encode(t or "", add_special_tokens=False).ids, 1] for _, t in rows)
    pieces = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at, texts = 0, []
    for p in pieces:
        assert p.sequence_id * length + p.offset == at and p.offset + p.length <= length and len(p.ids) == 4 * p.length
        at += p.length
        if p.start == 0:
            texts.append([p.doc_id, p.doc_tokens, b""])
        assert texts[-1][0] == p.doc_id and len(texts[-1][2]) == 4 * p.start
        texts[-1][2] += p.ids
    assert all(len(ids) == 4 * n for _, n, ids in texts)
    assert sorted(np.frombuffer(ids, "<u4").tolist() for *_, ids in texts) == want


def test_round_trip(spark, tokenizer_file):
    rows = [(i, f"Document {i}: ok. it's <|endoftext|> ÉTÉ déjà\x1cvu " * (i % 7)) for i in range(60)]
    rows += [(3, "again"), (None, "no id"), (61, None), (62, ""), (63, "long text, " * 3000), (64, "A.B, c!!. D'S. \u00c9., 3.5. x\u0301. \u00bb, I'D, end.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as ids", "1 as part", "'y' as start")
    check(pack_documents(docs.repartition(5), tokenizer_file, 64).collect(), rows, tokenizer_file, 64)
    assert pack_documents(docs.limit(0), tokenizer_file).collect() == []


def test_whole_documents(spark, small_dir, tokenizer_file):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_file).collect()
    check(pieces, [(r.doc_id, r.text) for r in docs.collect()], tokenizer_file, 2048)
    got = {(r.doc_id, r.start): r.ids_crc32 for r in packed_documents(spark, small_dir).collect()}
    assert got == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}
