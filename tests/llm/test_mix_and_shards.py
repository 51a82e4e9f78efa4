"""Source mixing and sharding: exact targets, whole copies, even and gapless shards."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.llm import queries, sharding, source_mixing
from tests.llm.helpers import ODD_TEXTS, WORD, documents, sentence


def brute_targets(sizes: dict, weights=(5.0, 2.0, 1.0), most=3):
    """Share by weight; stop at the caps and share the excess anew until none is above."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    w = {s: weights[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * w[s] / sum(w[x] for x in free) for s in free}
        above = [s for s in free if share[s] > most * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: most * sizes[s] for s in above}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(3)
    texts = ODD_TEXTS + [sentence(rng, int(rng.paretovariate(1.2) * 20) % 3000 + 1) for _ in range(3000)]
    sources = [rng.choice(["a"] * 6 + ["b", "c", "É", "z", None]) for _ in texts]
    texts += ["same text again"] * 1500
    sources += ["tiny"] * 5 + ["a"] * 1495
    path = str(tmp_path_factory.mktemp("mix"))
    documents(spark, texts, sources).write.parquet(f"{path}/documents.parquet")
    return path, texts, sources


def test_mix(spark, corpus):
    path, texts, sources = corpus
    rows = queries.source_mix(spark, path).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = [len(WORD.findall(t or "")) for t in texts]
    by_source, taken, largest = Counter(), Counter(), Counter()
    for size, source in zip(sizes, sources):
        by_source[source] += size
        largest[source] = max(largest[source], size)
    targets = brute_targets(by_source)
    for r in rows:
        size, source = sizes[r["doc_id"]], sources[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size, by_source[source])
        assert r["target"] == pytest.approx(targets[source], rel=1e-9)
        assert 0 <= r["taken"] <= 3 * size and (size == 0 or r["taken"] % size == 0)
        taken[source] += r["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6, source
    again = queries.source_mix(spark.newSession(), path).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in rows}


def test_mix_takes_long_and_short_documents_alike(spark):
    rng = random.Random(4)
    texts = [sentence(rng, n) for n in [5, 50, 500] * 1200]
    rows = source_mixing.mixing_plan(documents(spark, texts, ["a", "b"] * 1800)).where("source = 'a'").collect()
    copies = defaultdict(list)
    for r in rows:
        copies[r["size"]].append(r["copies"])
    rate = rows[0]["target"] / rows[0]["source_size"]
    assert all(abs(np.mean(c) - rate) < 0.08 for c in copies.values())


def test_mixed_documents_repeat_rows(spark):
    docs = documents(spark, ODD_TEXTS + ["a b c", "a b c", "d e"], ids=[None, 1, 1] + list(range(3, 11)))
    plan = {(r["doc_id"], r["text_hash"]): r["copies"] for r in source_mixing.mixing_plan(docs).collect()}
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(plan.values())
    assert source_mixing.mixed_documents(docs.limit(0)).count() == 0
    named = docs.toDF("_id", "_row", "_hash", "_copies", "_source")
    again = source_mixing.mixed_documents(named, "_id", "_row", "_copies")
    assert again.columns == named.columns and sorted(map(repr, map(tuple, again.collect()))) == sorted(
        map(repr, map(tuple, mixed.collect())))


def test_shards(spark, corpus):
    path, texts, _ = corpus
    rows = queries.training_shards(spark, path).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, size, count, homes = defaultdict(list), Counter(), Counter(), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
        homes[data].add(r["shard"])
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) <= 1.02 * min(size.values()) + 64
    assert all(len(h) == 1 for text, h in homes.items() if text != b"same text again")


def test_shards_of_odd_tables(spark):
    docs = documents(spark, [None, "", "x", "x"], ids=[None, 2, 2, 2])
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == 4 and len({(r["shard"], r["slot"]) for r in rows}) == 4
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0


def test_placement_prefers_free_capacity():
    items = np.array([[0.25, 0.0], [0.0, 0.25], [0.25, 0.25], [0.25, 0.25], [0.25, 0.25]])
    shard = sharding.place(items, 2, (1.0, 1.0))
    loads = np.zeros((2, 2))
    np.add.at(loads, shard, items)
    assert loads.max() <= 0.75
