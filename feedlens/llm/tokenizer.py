"""Byte-level tokenizers from public rank files, for texts of any length."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np

#: How the vocabulary's texts are split before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"

#: The splitter backtracks over each run of blanks and gives up on very long ones, so these are cut out first.
LONG_BLANKS = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file of a byte-level vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Tokenizer:
    """Encodes texts and decodes ids; ``reserved`` strings get the ids after the vocabulary's.

    No text is ever encoded as a reserved id; callers put these in themselves.
    """

    def __init__(self, vocabulary: bytes, reserved: tuple[str, ...] = ()):
        import tiktoken

        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        first = max(self.ranks.values()) + 1
        self.reserved = {name: first + i for i, name in enumerate(reserved)}
        self.size = first + len(reserved)
        self._split = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.reserved)
        self.decode = self._split.decode_bytes

    @cached_property
    def _whole(self):
        import tiktoken

        return tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        out, at = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= 10000 else ():
            # The splitter leaves a run's last blank to the word behind it.
            end = run.end() - (run.end() < len(text))
            out += self._split.encode_ordinary(text[at:run.start()])
            out += self._whole.encode_ordinary(text[run.start():end])
            at = end
        return out + self._split.encode_ordinary(text[at:] if at else text)

    @cached_property
    def widths(self) -> np.ndarray:
        """Bytes of each ordinary token."""
        widths = np.zeros(self.size, dtype=np.int64)
        widths[list(self.ranks.values())] = [len(token) for token in self.ranks]
        return widths
