"""Near-duplicate components against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedlens.llm import components, jaccard_join
from tests.llm.helpers import ODD_TEXTS, WORD, documents, sentence


def shingles(text):
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = WORD.findall(fold)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in sets}


def edited(rng, text, n):
    w = text.split()
    for _ in range(n):
        w[rng.randrange(len(w))] = f"e{rng.randrange(10**6)}"
    return " ".join(w)


def near_copies():
    """Made-up texts of many sizes with edits on both sides of the threshold and one common passage."""
    rng = random.Random(8)
    texts = list(ODD_TEXTS) + ["one", "a b c d", "A b C d", "a b c d e f g h", "a b c d e f g", "b c d e f g h"]
    for n in (12, 30, 47, 48, 60, 130, 400, 900):
        for _ in range(4):
            text = sentence(rng, n, 3000)
            texts += [text, text.upper()] + [edited(rng, text, rng.randrange(1, max(2, n // 22))) for _ in range(5)]
    passage, original = sentence(rng, 60, 3000), sentence(rng, 150, 3000)
    texts += [sentence(rng, 60, 3000) + " " + passage for _ in range(60)]
    return texts + [edited(rng, original, rng.randrange(1, 7)) for _ in range(60)]


def test_components_of_near_copies(spark):
    texts = near_copies()
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    ids[40] = None
    rows = list(zip(ids, texts))
    got = jaccard_join.near_duplicates(documents(spark, texts, ids=ids).repartition(4)).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == want | {None: None}
    sizes = {i: len(shingles(t)) for i, t in rows}
    assert all(r["n_shingles"] == sizes[r["doc_id"]] for r in got)


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b c d e f"] * 3 + [None, ""], ids=[5, 5, 3, 9, 9])
    got = sorted(tuple(r) for r in jaccard_join.near_duplicates(docs).collect())
    assert got == [(3, 2, 3), (5, 2, 3), (5, 2, 3), (9, 0, 9), (9, 0, 9)]
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def groups(spark, texts, ids=None):
    got = jaccard_join.near_duplicates(documents(spark, texts, ids=ids).repartition(4)).collect()
    return {r["doc_id"]: r["component_id"] for r in got}


def test_copies_that_are_linked_only_through_their_original(spark):
    """Made-up copies of one long text, each similar to it and not to one another; the original comes last."""
    rng = random.Random(4)
    original = sentence(rng, 1004, 10**6)
    copies = []
    for _ in range(200):
        w = original.split()
        for at in rng.sample(range(0, 1000, 5), 19):
            w[at + 2] = f"e{rng.randrange(10**9)}"
        copies.append(" ".join(w))
    a, b, whole = shingles(copies[0]), shingles(copies[1]), shingles(original)
    assert 100 * len(a & whole) >= 75 * len(a | whole) and 100 * len(a & b) < 75 * len(a | b)
    assert set(groups(spark, [*copies, original]).values()) == {0}


def test_extensions_of_a_short_text(spark):
    """Made-up texts of one word more than a short one, each similar to it and not to one another."""
    texts = [f"one two three four five six seven more{k}" for k in range(60)] + ["one two three four five six seven"]
    assert set(groups(spark, texts).values()) == {0}


def test_a_row_without_an_id_hides_no_equal_text(spark):
    text = sentence(random.Random(5), 100, 3000)
    docs = documents(spark, [text, text, text + " end"], ids=[None, 5, 3]).coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {None: None, 5: 3, 3: 3}


def test_unlike_texts_with_equal_ids_both_stay(spark):
    rng = random.Random(6)
    a, b, c = (sentence(rng, 100, 3000) for _ in range(3))
    docs = documents(spark, [a, b, a + " end", a, c, c, None, None], ids=[5, 5, 3, 5, 5, None, 7, 7]).repartition(3)
    got = jaccard_join.first_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in got.collect())) == sorted(
        [(3, a + " end"), (5, b), (5, c), (0, c), (7, "")])
    named = docs.toDF("_id", "_text", "_key", "_row", "component_id")
    again = jaccard_join.first_of_each_group(named, id_col="_id", text_col="_text")
    assert again.columns == named.columns and sorted(map(repr, map(tuple, again.collect()))) == sorted(
        map(repr, map(tuple, got.collect())))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_a_graph(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {i: i for link in links for i in link}
    for _ in range(100):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert got == {i: r for i, r in root.items() if i != r}

def test_crowded_pairs_lose_no_link_between_components(spark):
    """Invented sets: edited copies of one set, some of them with a second common part or cut short."""
    rng = random.Random(3)
    base, extra = range(100), range(1000, 1030)
    sets = []
    for k in range(120):
        s = set(base) | (set(extra) if k % 4 == 0 else set())
        s -= set(rng.sample(sorted(s), rng.choice([3, 12, 20, 40])))
        s |= {10_000 + 100 * k + i for i in range(rng.choice([0, 8, 16, 30]))}
        sets.append(s)
    packed = [(k, np.array(sorted(s), dtype=np.uint64).tobytes()) for k, s in enumerate(sets)]
    family = spark.createDataFrame([(k, k, len(s)) for k, s in enumerate(sets)], "print bigint, component bigint, size bigint")
    met = jaccard_join._crowded_pairs(family, spark.createDataFrame(packed, "print bigint, shingles binary"), 75)
    met = {tuple(r) for r in met.collect()}
    similar = {(i, j) for j in range(120) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert similar and similar <= met
    assert len(met) < 120 * 119 // 2
