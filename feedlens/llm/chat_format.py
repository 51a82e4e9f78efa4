"""Conversations as token sequences for training, with the spans that the loss covers.

Roles and texts are encoded by themselves and joined by reserved ids, so a text
can never form a mark of the template.  Where a text contains the written form of a
mark, a backslash goes into it, which is taken out again on reading; so the format
stays readable as plain text too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.tokenizer import Tokenizer

START, TEXT, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: The role whose texts are learned.
LEARNED = "assistant"

_NAMES = "|".join(mark[2:-2] for mark in MARKS)
_MARK = re.compile(rf"<\|(\\*(?:{_NAMES})\|>)")
_ESCAPED = re.compile(rf"<\|\\(\\*(?:{_NAMES})\|>)")


def escape(text: str) -> str:
    """Put one more backslash into every written mark: ``<|im_end|>`` becomes ``<|\\im_end|>``."""
    return _MARK.sub(r"<|\\\1", text) if "<|" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1", text) if "<|" in text else text


def format_conversations(turns: DataFrame, vocabulary: bytes, learned: str = LEARNED) -> DataFrame:
    """Every turn as token ids, placed in the token sequence of its conversation.

    ``conv_id, position, start, token_ids, loss_start, loss_end``, one row per input
    row (``conv_id, turn, role, text``; other columns are left out).  A turn reads
    mark, role, mark, text, mark.  ``start`` counts the conversation's tokens before
    the turn and ``loss_start, loss_end`` bound the text of a learned turn in the same
    count; both are null for other turns.  ``position`` counts turns from 0 by ``turn``,
    null first; equal turns follow their role and text.  Null roles and texts count as
    empty; rows without a conversation id form one conversation.

    Texts are encoded where they are read, before turns are brought together, so one
    very long conversation only adds its finished tokens to one task.  That task
    streams them: a conversation's rows are adjacent and in order within a partition
    of the result, and are never held together.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    # Tokens travel as the narrowest numbers that hold every id.
    packed = np.dtype("<u2" if Tokenizer(vocabulary, MARKS).size <= 1 << 16 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(vocabulary, MARKS)
        start, text_mark, end = ([tokenizer.reserved[m]] for m in MARKS)
        head = lru_cache(1000)(lambda role: start + tokenizer.encode(escape(role)) + text_mark)
        for batch in batches:
            heads, tokens = [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                before = head(role or "")
                heads.append(len(before))
                tokens.append(np.array(before + tokenizer.encode(escape(text or "")) + end, dtype=packed).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"),
                 pa.array([role == learned for role in batch.column("role").to_pylist()], pa.bool_()),
                 pa.array(heads, pa.int32()), pa.array(tokens, pa.binary())],
                names=["conv_id", "turn", "learned", "head", "tokens"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, position, length = None, 0, 0
        for batch in batches:
            positions, starts = [], []
            sizes = [len(t) // packed.itemsize for t in batch.column("tokens").to_pylist()]
            for conv_id, size in zip(batch.column("conv_id").to_pylist(), sizes):
                if (conv_id,) != last:
                    last, position, length = (conv_id,), 0, 0
                positions.append(position), starts.append(length)
                position, length = position + 1, length + size
            begin = np.array(starts, dtype=np.int64)
            silent = ~np.array(batch.column("learned").to_pylist(), dtype=bool)
            ids = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), dtype=packed).astype(np.int32)
            bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(positions, pa.int64()), pa.array(begin),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids)),
                 pa.array(begin + np.array(batch.column("head").to_pylist(), dtype=np.int64), mask=silent),
                 pa.array(begin + np.array(sizes, dtype=np.int64) - 1, mask=silent)],
                names=["conv_id", "position", "start", "token_ids", "loss_start", "loss_end"])

    encoded = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        encode, f"conv_id {id_type}, turn {turns.schema['turn'].dataType.simpleString()}, learned boolean, head int, tokens binary")
    return encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tokens").mapInArrow(
        place, f"conv_id {id_type}, position bigint, start bigint, token_ids array<int>, loss_start bigint, loss_end bigint")


class _Reader:
    """What one conversation's tokens say, as running counts and digests."""

    def __init__(self):
        self.turns, self.loss_chars, self.chars = 0, 0, 0
        self.text, self.loss = hashlib.sha256(), hashlib.sha256()


def read_back(formatted: DataFrame, vocabulary: bytes) -> DataFrame:
    """What formatted conversations say, read from their tokens and loss spans alone.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``, one row
    per conversation.  ``turns_sha256`` covers role, line break, text, line break of
    each turn, ``loss_sha256`` the text under the loss; ``formatted_chars`` counts the
    characters of the written format, marks included.  ``formatted`` has to be in the
    order in which :func:`format_conversations` leaves it.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def rows(done: list, id_arrow: pa.DataType) -> pa.RecordBatch:
        values = [(c, r.turns, r.text.hexdigest(), r.loss_chars, r.loss.hexdigest(), r.chars) for c, r in done]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*values), [id_arrow, *types])], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(vocabulary, MARKS)
        _, text_mark, _ = (tokenizer.reserved[m] for m in MARKS)
        conv, reader, id_arrow = None, None, None
        for batch in batches:
            done = []
            id_arrow = batch.schema.field(0).type
            for conv_id, start, ids, loss_start, loss_end in zip(
                    *(batch.column(c).to_pylist() for c in ("conv_id", "start", "token_ids", "loss_start", "loss_end"))):
                if start == 0:
                    if reader is not None:
                        done.append((conv, reader))
                    conv, reader = conv_id, _Reader()
                at = ids.index(text_mark)
                role, text = (tokenizer.decode(part).decode() for part in (ids[1:at], ids[at + 1:-1]))
                reader.turns += 1
                reader.chars += len(role) + len(text) + sum(map(len, MARKS))
                reader.text.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                if loss_start is not None:
                    learned = unescape(tokenizer.decode(ids[loss_start - start:loss_end - start]).decode())
                    reader.loss_chars += len(learned)
                    reader.loss.update(learned.encode())
            if done:
                yield rows(done, id_arrow)
        if reader is not None:
            yield rows([(conv, reader)], id_arrow)

    return formatted.select("conv_id", "start", "token_ids", "loss_start", "loss_end").mapInArrow(
        read, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
