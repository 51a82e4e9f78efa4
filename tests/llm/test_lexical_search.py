"""Ranked search against scores computed for every document from whole strings."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import lexical_search as ls
from tests.llm.helpers import ODD_TEXTS, documents, sentence

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def terms_of(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute_force(docs, queries, k=10):
    """(query row, rank, doc_id, score) by scoring every document; docs are (id, text)."""
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for q, text in enumerate(queries):
        found = []
        for i, tf in counts:
            if not tf or i is None:
                continue
            m = 25 + (75 * sum(tf.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * ((10**9 * tf[t]) // (1000 * tf[t] + 8 * m)) for t in terms_of(text) if tf[t])
            if score > 0:
                found.append((-score, i))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]
    return out


def queries_table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")


def ranking(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice((3, 30, 300)), rng.choice((40, 400, 4000))) for _ in range(1500)]
    texts += ODD_TEXTS + ["W1 w2-W3_w4", "É é É", "w1" * 50] + [texts[3]] * 60
    return texts


QUERIES = ["w1 w2 w3", "w399 w3999 W17", "w5 w5 w5 w6", "unknown words only", "", None, "é É", "w1,w2;w3 unknown"]


def test_equals_scoring_every_document(spark, corpus):
    queries = QUERIES + [sentence(random.Random(i), 25, 900) for i in range(30)] + [corpus[3]]
    index = ls.build_index(documents(spark, corpus).repartition(3))
    want = sorted(brute_force(list(enumerate(corpus)), queries))
    assert ranking(ls.search(index, queries_table(spark, queries))) == want
    # The same in several blocks of queries, and for another list length.
    assert ranking(ls.search(index, queries_table(spark, queries), queries_at_once=7)) == want
    assert ranking(ls.search(index, queries_table(spark, queries), k=3)) == sorted(
        brute_force(list(enumerate(corpus)), queries, 3))


def test_bounds_never_fall_below_scores_and_exclude_most_documents(corpus):
    queries = [sentence(random.Random(i), 12, 4000) for i in range(20)]
    parts = list(ls.count_terms(pa.array(queries)))
    wanted = np.unique(np.concatenate([p[3] for p in parts]))
    rows = [(pa.array(range(row, end)), docs, terms, counts)
            for row, end, docs, terms, counts in ls.count_terms(pa.array(corpus))]
    assert len(rows) == 1
    scored = total = 0
    best = ls._Best(len(queries), 10)
    asked = [(np.searchsorted(wanted, parts[0][3][parts[0][2] == q]), np.full((parts[0][2] == q).sum(), 1000))
             for q in range(len(queries))]
    for batch in ls._blocks(rows, len(corpus)):
        block = ls._Block({n: batch.column(n)[0].as_py() for n in batch.schema.names}, wanted, 1500, 150_000)
        tf = block.frequencies(np.arange(len(block.ids)))
        for terms, weights in asked:
            exact = weights @ ls.saturation(tf[terms], block.m)
            assert (block.bounds(terms, weights.astype(float)) >= exact).all()
        scored += ls._search_block(block, asked, best)
        total += len(asked) * len(block.ids)
    assert scored < total / 4


def test_very_long_texts(spark):
    rng = random.Random(1)
    texts = [sentence(rng, 3_000_000, 50_000), "a" * 5_000_000, "-" * 5_000_000, "w1 w2", "a"]
    queries = ["w1 w2 w49999", "a" * 5_000_000, "a"]
    got = ranking(ls.search(ls.build_index(documents(spark, texts)), queries_table(spark, queries)))
    assert got == sorted(brute_force(list(enumerate(texts)), queries))


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, "x y"), (4, "x y"), (4, "x y"), (2, "x"), (9, "y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_terms int")
    items = spark.createDataFrame([(None, "x"), (1, "x"), (1, "x")], "item_id int, text string")
    got = ls.search(ls.build_index(docs), items).collect()
    assert [r["doc_id"] for r in sorted(got, key=lambda r: (r["item_id"] or 0, r["rank"]))][:3] == [2, 4, 4]
    assert len(got) == 9
    assert ls.search(ls.build_index(docs.where("false")), items).count() == 0
    assert ls.search(ls.build_index(docs), items.where("false")).count() == 0
