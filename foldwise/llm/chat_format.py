"""Turn conversations into token ids for training, and back.

A turn reads ``<s>role[INST]text</s>``, or ``<s>assistant[/INST]text</s>`` where the
model is to learn the text.  The four control strings have reserved ids that no text
can produce, because roles and texts are encoded apart from them.  Where a text itself
holds a control string, a backslash after its first character marks it as text; one more
is added where some stand there already, which makes the step reversible.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTROLS = ["<s>", "[INST]", "[/INST]", "</s>"]
LEARNED_ROLE = "assistant"

_HIDDEN = re.compile(r"(<|\[)(\\*)(?=/?(?:s>|INST\]))")
_SHOWN = re.compile(r"(<|\[)(\\*)\\(?=/?(?:s>|INST\]))")


def escape(text: str) -> str:
    """Mark the control strings in a text as text."""
    return _HIDDEN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """The text before ``escape``."""
    return _SHOWN.sub(r"\1\2", text)


_TOKENIZERS: dict[str, object] = {}


def _tokenizer(file: str):
    if file not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _TOKENIZERS[file] = Tokenizer.from_file(file)
        _TOKENIZERS[file].encode_special_tokens = True
    return _TOKENIZERS[file]


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids and loss mask of each turn, and its place in its conversation.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored.  Returns conv_id, position (of the turn, from 0), start (tokens of the
    conversation before it), ids, and learn_from and learn_to, the part of ids
    that the loss covers.  Turns are in the order of turn, then role, then text,
    nulls first; repeated rows are turns of their own.  Null roles and texts are
    empty, and rows with a null conv_id make one conversation.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        start, read, learn, end = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 4)
        for batch in batches:
            roles, texts = ([escape(x or "") for x in batch.column(k).to_pylist()] for k in (2, 3))
            encoded = [x.ids for x in tokenizer.encode_batch_fast(roles + texts, add_special_tokens=False)]
            ids, first, last = [], [], []
            for raw, role, text in zip(batch.column(2).to_pylist(), encoded, encoded[len(roles) :]):
                learned = raw == LEARNED_ROLE
                ids.append([start, *role, learn if learned else read, *text, end])
                first.append(len(role) + 2 if learned else 0)
                last.append(len(ids[-1]) - 1 if learned else 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(first, pa.int32()), pa.array(last, pa.int32())], names)

    names = ["conv_id", "turn", "role", "text", "ids", "learn_from", "learn_to"]
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    turns = turns.mapInArrow(encode, "conv_id long, turn long, role string, text string, ids array<int>, learn_from int, learn_to int")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.size("ids")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return turns.select("conv_id", (F.row_number().over(order) - 1).alias("position"), F.coalesce(before, F.lit(0)).alias("start"), "ids", "learn_from", "learn_to")


class _Digest:
    """What is known of a conversation while its turns go by."""

    def __init__(self) -> None:
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.n_learned = self.n_chars = 0


def read_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode formatted turns, and sum up each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text and line end of
    each turn), loss_chars and loss_sha256 (of the text under the loss mask) and
    formatted_chars (of the whole conversation with its control strings).  Turns
    stream by in order, so a conversation of any length takes no more memory.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        controls = tokenizer.get_vocab_size()
        current, known = None, None
        for batch in batches:
            done = []
            for conv_id, ids, first, last in zip(*(column.to_pylist() for column in batch.columns)):
                if known is None or conv_id != current:
                    done += [(current, known)] if known else []
                    current, known = conv_id, _Digest()
                middle = next(i for i in range(1, len(ids)) if ids[i] >= controls)
                role, text, learned = tokenizer.decode_batch([ids[1:middle], ids[middle + 1 : -1], ids[first:last]], skip_special_tokens=False)
                known.n_turns += 1
                known.n_chars += len(role) + len(text) + sum(len(CONTROLS[ids[i] - controls]) for i in (0, middle, -1))
                known.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                known.n_learned += len(unescape(learned))
                known.learned.update(unescape(learned).encode())
            yield rows(done)
        if known:
            yield rows([(current, known)])

    def rows(done: list[tuple[int | None, _Digest]]) -> pa.RecordBatch:
        values = [(c, d.n_turns, d.turns.hexdigest(), d.n_learned, d.learned.hexdigest(), d.n_chars) for c, d in done]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in values], schema)

    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    schema = pa.schema(list(kinds.items()))
    turns = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "ids", "learn_from", "learn_to")
    return turns.mapInArrow(decode, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_digests(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format all conversations and sum up what is read back from the token ids."""
    return read_conversations(format_conversations(conversations, tokenizer_file), tokenizer_file)
