"""Benchmark decontamination, and the stages from documents to shards."""

from __future__ import annotations

import random

import corpus_pipeline
from feedlens.llm import decontamination
from tests.llm.helpers import ODD_TEXTS, documents, sentence


def edit_distance(item, text):
    """Fewest edits between the item and any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item):
        new = [i + 1]
        for j, d in enumerate(text):
            new.append(min(row[j] + (c != d), row[j + 1] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_distance():
    rng = random.Random(1)
    for _ in range(200):
        item = "".join(rng.choices("abc ", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc ", k=rng.randrange(0, 90)))
        assert decontamination.Item(1, item, 5).distance(text) == edit_distance(item, text)


def leaky(spark):
    """Made-up benchmark items planted whole, recased, edited and in part."""
    rng = random.Random(2)
    items = [sentence(rng, n, 500) for n in (8, 30, 60, 60)] + [None, "short", items_twice := sentence(rng, 20, 500), items_twice]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = list(ODD_TEXTS)
    for _ in range(60):
        item = rng.choice([x for x in items if x and len(x) > 20])
        chars = list(item)
        for _ in range(rng.randrange(0, len(item) // 12)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "z", "yy"])
        plant = rng.choice([item, item.upper(), item.replace(" ", "\n "), "".join(chars), "".join(chars), item[len(item) // 2:]])
        texts.append(" ".join([sentence(rng, 40, 500), plant, sentence(rng, 40, 500)]))
    return items, bench, texts


def test_leaks(spark):
    items, bench, texts = leaky(spark)
    docs = documents(spark, texts).withColumnRenamed("lang", "item_id")
    want = set()
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            if item and len(item) >= 20:
                n = edit_distance(decontamination.folded(item), decontamination.folded(text or ""))
                if n <= len(decontamination.folded(item)) * 5 // 100:
                    want.add((i, k))
    got = decontamination.benchmark_leaks(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want) > 20
    clean = decontamination.without_leaks(docs, bench)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in want}
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.without_leaks(docs.limit(0), bench).count() == 0


def test_short_items_count_as_whole_words(spark):
    # Made-up items of 3 to 19 characters.
    items = ["abc", "é 7", "what is 2+2?", "nineteen characters", "(x)", " ", ""]
    assert [len(i) for i in items[:4]] == [3, 3, 12, 19]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["say ABC, please", "abcd xabc abc1", "abc", "é\n7", "so what is  2+2?", "what is 2+2?x", "nineteen characters!",
             "nineteen charakters", "f(x)", "(x)", "xabc abc", None]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_leaks(documents(spark, texts), bench).collect()}
    assert found == {(0, 0), (2, 0), (3, 1), (4, 2), (6, 3), (9, 4), (10, 0)}


def test_items_in_several_blocks(spark, monkeypatch):
    items, bench, texts = leaky(spark)
    docs = documents(spark, texts)
    one = {tuple(r) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    monkeypatch.setattr(decontamination, "BLOCK", 300)
    assert {tuple(r) for r in decontamination.benchmark_leaks(docs, bench).collect()} == one


def test_pipeline(spark, tmp_path):
    items, bench, texts = leaky(spark)
    rng = random.Random(3)
    clean = [sentence(rng, 120, 9000) for _ in range(60)]
    texts = texts + clean + clean[:10] + [c + " end" for c in clean[:10]] + ["x " * 300]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    step, kept = docs, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        step = stage(spark, step, str(tmp_path))
        assert step.columns == docs.columns
        kept.append({r["doc_id"] for r in step.select("doc_id").collect()})
    first = len(texts) - 81
    assert kept[2] >= set(range(first, first + 60)) and max(kept[2]) < first + 60
    assert max(kept[0]) == len(texts) - 2 and not kept[0] & set(range(len(ODD_TEXTS)))
    shards = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in shards} <= kept[2] and len({(r["shard"], r["slot"]) for r in shards}) == len(shards)
