"""Remove passages that an earlier document already has.

Documents meet on anchors (short word runs chosen by their hash).  Around an anchor,
hashes of whole runs of windows are compared first and single windows where those
differ; a word is removed if a window that an earlier document also has covers it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hashed import word_bounds, word_codes
from feedlens.llm.repeats import covered, repeated_windows

#: Words of a passage that count as a repeat, and of the seeds that documents meet on.
WINDOW, SEED = 50, 14


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, offsets)
    return word_codes(data, starts, ends), first


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept``, one row per input row.

    A word is removed if it lies in ``window`` consecutive words that also start
    in a document with a smaller id; passages are judged on the input, not on what
    is left.  ``kept`` holds the other words joined by single spaces.  Null, empty
    and blank texts have no words.  Rows with a null id neither lose words nor make
    others lose any; rows with equal ids do not repeat each other.
    """
    table = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    repeated = repeated_windows(table, word_units, window, seed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, digests, kept = [], [], [], []
            masks = covered(*batch.columns[1:], word_units, window, seed)
            for text, gone in zip(batch.column(1), masks):
                # bytes.split() splits at exactly the six separators.
                words = text.as_py().encode().split() if text.is_valid else []
                total.append(len(words))
                if gone.any():
                    words = [w for w, out in zip(words, gone.tolist()) if not out]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return table.join(repeated, "doc_id", "left").select("doc_id", "text", "cells", "windows").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
