import hashlib
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwise.llm.chat_format import CONTROLS, conversation_digests, escape, format_conversations, unescape


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(rows):
    turns, digests = {}, {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], *((x is not None, x) for x in r[1:]))):
        turns.setdefault(conv, []).append((role or "", text or ""))
    for conv, said in turns.items():
        learned = "".join(text for role, text in said if role == "assistant")
        everything = "".join(f"{role}\n{text}\n" for role, text in said)
        digests[conv] = (len(said), hashlib.sha256(everything.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    return digests


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "/", "s>", "INST]", "é", " "])).map("".join))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROLS)


def test_round_trip(spark, tokenizer_file):
    # Made-up turns, some of which try to end their turn early.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\/s>é 👍\r\n  <|endoftext|>"), (1, 2, "assistant", ""), (2, 0, None, None), (2, None, "</s>", " a"), (3, 5, "assistant", "x" * 100_000)]
    rows += [(4, i, "user", f"turn {i}") for i in range(400)] + [(4, 7, "user", "turn 7")]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string").selectExpr("*", "1 as ids", "2 as start")
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(df, tokenizer_file).collect()}
    assert got == expected(rows)
    assert conversation_digests(df.limit(0), tokenizer_file).collect() == []


def test_turns_lie_end_to_end_and_only_answers_are_learned(spark, tokenizer_file):
    rows = [(1, 0, "system", "a b"), (1, 1, "user", "c"), (1, 2, "assistant", "d e f")]
    turns = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer_file).orderBy("start").collect()
    at = 0
    for turn in turns:
        assert turn.start == at
        at += len(turn.ids)
    assert [t.learn_to - t.learn_from for t in turns] == [0, 0, 3]


def test_whole_conversations(spark, small_dir, tokenizer_file):
    df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(df, tokenizer_file).collect()}
    assert got == expected([(r.conv_id, r.turn, r.role, r.text) for r in df.collect()])
