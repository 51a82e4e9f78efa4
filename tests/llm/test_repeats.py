"""Removal of repeated passages and byte strings, against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from feedlens.llm import substring_dedup, suffix_dedup
from feedlens.llm.hashed import word_bounds
from tests.llm.helpers import ODD_TEXTS, WORD, documents, sentence


def brute(rows, split, window):
    """Per row: units, and which of them are covered by a window that starts in a smaller id."""
    first = {}
    for i, text in rows:
        units = split(text or "")
        for k in range(len(units) - window + 1 if i is not None else 0):
            key = tuple(units[k:k + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, text in rows:
        units = split(text or "")
        gone = [False] * len(units)
        for k in range(len(units) - window + 1 if i is not None else 0):
            if first[tuple(units[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        out.append((units, gone))
    return out


def copied_texts():
    """Made-up texts with whole copies, copied passages around the threshold, edits and repeats."""
    rng = random.Random(11)
    passages = [sentence(rng, n, 900) for n in (49, 50, 51, 70, 200)] + ["la " * 120, "x" * 70, "ab" * 60]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        parts = [sentence(rng, rng.randrange(0, 60), 900) for _ in range(3)]
        texts.append(rng.choice([" ", "\n"]).join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]]))
    for text in rng.sample(texts[10:], 30):
        at = rng.randrange(len(text))
        texts += [text, text[:at] + "é" + text[at:], text[at:]]
    return texts


def rows_of(spark):
    texts = copied_texts()
    ids = list(range(len(texts)))
    random.Random(2).shuffle(ids)
    ids[20], ids[21], ids[30] = None, ids[22], ids[31]
    return list(zip(ids, texts)), documents(spark, texts, ids=ids).repartition(5)


def test_passages(spark):
    rows, docs = rows_of(spark)
    want = sorted((str(i), len(u), sum(g), hashlib.sha256(" ".join(w for w, x in zip(u, g) if not x).encode()).hexdigest())
                  for (i, _), (u, g) in zip(rows, brute(rows, WORD.findall, 50)))
    got = substring_dedup.without_repeated_passages(docs).collect()
    assert sorted((str(r["doc_id"]), *r[1:4]) for r in got) == want
    assert all(hashlib.sha256(r["kept"].encode()).hexdigest() == r["kept_sha256"] for r in got)


def test_bytes(spark):
    rows, docs = rows_of(spark)
    want = []
    for (i, _), (u, g) in zip(rows, brute(rows, str.encode, 50)):
        runs = sum(x and not (k and g[k - 1]) for k, x in enumerate(g))
        want.append((str(i), len(u), sum(g), runs, hashlib.sha256(bytes(b for b, x in zip(u, g) if not x)).hexdigest()))
    got = suffix_dedup.without_repeated_bytes(docs).collect()
    assert sorted((str(r["doc_id"]), *r[1:5]) for r in got) == sorted(want)


def test_empty_table(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert substring_dedup.without_repeated_passages(empty).count() == 0
    assert suffix_dedup.without_repeated_bytes(empty).count() == 0


def test_word_bounds():
    texts = [(t or "").encode() for t in ODD_TEXTS] + [b"a", b"b c", b"", b" d"]
    offsets = np.cumsum([0] + [len(t) for t in texts])
    starts, ends, first = word_bounds(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets)
    data = b"".join(texts)
    for k, text in enumerate(texts):
        assert [data[a:b] for a, b in zip(starts[first[k]:first[k + 1]], ends[first[k]:first[k + 1]])] == text.split()
