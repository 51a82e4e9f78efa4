"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n: int, words: int = 60) -> str:
    """Made-up prose of n words over a small vocabulary."""
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def documents(spark, texts, sources=None, ids=None):
    """A documents table; sources cycle over three names and null unless given."""
    names = sources or [("a", "b", "ñ", None)[i % 4] for i in range(len(texts))]
    ids = ids or range(len(texts))
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, names)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \t\n", "one", "É x y", "a\x0bb\x0cc\rd", "\n\nx\n\nx\n \n", "🙂 🙂 🙂 🙂 🙂 🙂"]
