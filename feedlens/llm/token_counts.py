"""Count tokens per section from one encoding of each whole document.

Encoding sections by themselves gives other tokens at their edges than the
document has.  So each text is encoded once, the tokens' byte spans are laid
over the sections' spans, and a token that crosses a border goes to the section
that holds its first byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.tokenizer import Tokenizer


def line_starts(data: bytes) -> np.ndarray:
    """Byte offsets at which sections start: sections are lines, each with its line break."""
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1
    starts = np.concatenate(([0], breaks))
    return starts[starts < max(len(data), 1)]


def attribute(token_starts: np.ndarray, token_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens per section by first byte, and how many tokens cross a border."""
    section = np.searchsorted(starts, token_starts, side="right") - 1
    crossing = np.searchsorted(starts, token_ends - 1, side="right") - 1 > section
    return np.bincount(section, minlength=len(starts)), int(crossing.sum())


def section_token_counts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_sections, n_crossing, section_tokens``, one row per input row.

    ``section_tokens`` lists the tokens of each line and sums to ``n_tokens``;
    ``n_crossing`` counts tokens that reach into a later line.  An empty text
    is one empty section; a null text has neither sections nor tokens.  Null
    ids and repeated rows are counted like others.
    """
    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_tokens bigint, n_sections bigint, "
              "n_crossing bigint, section_tokens array<bigint>")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(vocabulary)
        for batch in batches:
            totals, crossings, sections = [], [], []
            for value in batch.column(1):
                text = value.as_py()
                if text is None:
                    totals.append(0), crossings.append(0), sections.append([])
                    continue
                ends = np.cumsum(tokenizer.widths[np.array(tokenizer.encode(text), dtype=np.int64)])
                counts, crossing = attribute(np.concatenate(([0], ends[:-1]))[:len(ends)], ends, line_starts(text.encode()))
                totals.append(len(ends)), crossings.append(crossing), sections.append(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(map(len, sections), pa.int64()),
                 pa.array(crossings, pa.int64()), pa.array(sections, pa.list_(pa.int64()))],
                names=["doc_id", "n_tokens", "n_sections", "n_crossing", "section_tokens"])

    return docs.select(id_col, text_col).mapInArrow(count, schema)
