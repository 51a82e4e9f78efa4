"""Remove byte strings that an earlier document already has, by sorting sampled suffixes.

As in induced sorting, only some suffixes are sorted themselves: those that start
at a local minimum of a hash, at least one in every byte string of the threshold's
length.  Spark's sort is the external queue: it spills to disk, so that a shard may
be far larger than memory.  Neighbours in sorted order that agree over their whole
extent settle all suffixes around them at once; where they agree only in part, the
suffixes in between are induced from the sampled one and sorted in a second,
much smaller turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hashed import BYTE_CODES
from feedlens.llm.repeats import covered, repeated_windows

#: Bytes of a string that counts as a repeat, and of the prefix that sampled suffixes are sorted by.
WINDOW, SEED = 50, 28


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], offsets


def without_repeated_bytes(docs: DataFrame, window: int = WINDOW, seed: int = SEED,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``, one row per input row.

    A byte of the UTF-8 text is removed if it lies in ``window`` bytes that also
    start in a document with a smaller id; strings are judged on the input.
    ``n_spans`` counts the maximal removed runs; ``kept`` (binary, since a cut may
    split a character) holds the other bytes.  Null texts count as empty.  Rows with
    a null id neither lose bytes nor make others lose any; rows with equal ids do not
    repeat each other.
    """
    table = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    repeated = repeated_windows(table, byte_units, window, seed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, runs, digests, kept = [], [], [], [], []
            masks = covered(*batch.columns[1:], byte_units, window, seed)
            for text, gone in zip(batch.column(1), masks):
                data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                total.append(len(data))
                removed.append(int(np.count_nonzero(gone)))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
                kept.append(data[~gone].tobytes())
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            longs = [pa.array(x, pa.int64()) for x in (total, removed, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *longs, pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return table.join(repeated, "doc_id", "left").select("doc_id", "text", "cells", "windows").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
