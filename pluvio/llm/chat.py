"""Chat formatting at the level of tokens.

Every turn is encoded by itself: its role and text become token ids, and the
template's control strings are spliced in as reserved ids above the
vocabulary, so no text can produce them.  The loss mask follows from prefix
sums over the segment lengths.  A control string that occurs inside a text
is escaped (a backslash behind its first character), so the rendered string
can be parsed as well.

A turn is rendered as ``[INST]role[/INST]text</s>``.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.byte_bpe import load_ranks, read_bytes
from pluvio.llm.common import partitions, text_slices
from pluvio.llm.token_counts import SPLIT_PATTERN

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Control strings, in the order of their reserved ids.
CONTROLS = ("[INST]", "[/INST]", "</s>", "<s>")
ROLE, TEXT, END = 0, 1, 2
PLAIN = regex.compile(r"([<\[])(\\*)(?=/?s>|/?INST\])")
ESCAPED = regex.compile(r"([<\[])\\(\\*)(?=/?s>|/?INST\])")


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_turns(df: DataFrame, ranks_path: str, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row a turn: ``conv_col``, ``turn_col``, ``token_ids`` and ``loss_mask`` (1 on the text of ``learn_role``).

    Null roles and texts count as empty.  A conversation's training sequence
    is its turns one after the other.
    """
    raw = df.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))
    schema = T.StructType([df.schema[conv_col], df.schema[turn_col], T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("loss_mask", T.ArrayType(T.ByteType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(raw.value)
        control = max(ranks.values()) + 1
        encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        encode = lambda t: encoding.encode_to_numpy(escape(t or ""), disallowed_special=()).astype(np.int32)
        reserved = [np.array([control + c], np.int32) for c in (ROLE, TEXT, END)]
        for batch in batches:
            for start, stop in text_slices(batch.column(3)):
                part = batch.slice(start, stop - start)
                roles, texts = part.column(2).to_pylist(), part.column(3).to_pylist()
                segments = [s for r, t in zip(roles, texts, strict=True) for s in (reserved[0], encode(r), reserved[1], encode(t), reserved[2])]
                ends = np.cumsum([0, *map(len, segments)], dtype=np.int32)
                learned = np.flatnonzero(np.array([r == learn_role for r in roles], bool))
                steps = np.zeros(ends[-1] + 1, np.int32)
                np.add.at(steps, ends[5 * learned + 3], 1)
                np.add.at(steps, ends[5 * learned + 4], -1)
                turns = pa.array(ends[::5])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(turns, pa.array(np.concatenate(segments))),
                     pa.ListArray.from_arrays(turns, pa.array(np.cumsum(steps[:-1]).astype(np.int8)))], names=schema.names)

    return df.select(conv_col, turn_col, role_col, text_col).mapInArrow(run, schema)


def read_back(turns: DataFrame, ranks_path: str, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What the formatted turns say, one row a conversation.

    Returns ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss
    mask) and ``formatted_chars`` (of the rendered string).  Turns of equal
    number go by their tokens.  A task reads its sorted turns as a stream and
    keeps running digests only, so a conversation of any length fits.
    """
    raw = turns.sparkSession.sparkContext.broadcast(read_bytes(ranks_path))
    schema = T.StructType([turns.schema[conv_col], T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
                           T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
                           T.StructField("formatted_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(raw.value)
        control = max(ranks.values()) + 1
        token = [b""] * control
        for piece, rank in ranks.items():
            token[rank] = piece
        text_of = lambda ids: b"".join(map(token.__getitem__, ids)).decode()
        marks = sum(len(CONTROLS[c]) for c in (ROLE, TEXT, END))
        current, state = object(), None

        def row() -> pa.RecordBatch:
            n, said, chars, loss, total = state
            values = [current, n, said.hexdigest(), chars, loss.hexdigest(), total]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds, strict=True)], names=schema.names)

        kinds = None
        for batch in batches:
            kinds = kinds or [batch.column(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for conv, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        yield row()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy().astype(bool)
                middle = int(np.flatnonzero(ids == control + TEXT)[0])
                role, text = text_of(ids[1:middle].tolist()), text_of(ids[middle + 1:-1].tolist())
                learned = unescape(text_of(ids[mask].tolist()))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += marks + len(role) + len(text)
        if state is not None:
            yield row()

    ordered = (turns.repartition(partitions(turns.sparkSession), conv_col)
               .sortWithinPartitions(F.col(conv_col), F.col(turn_col), F.col("token_ids")))
    return ordered.select(conv_col, "token_ids", "loss_mask").mapInArrow(run, schema)
