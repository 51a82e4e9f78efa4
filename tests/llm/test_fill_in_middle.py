"""Fill-in-the-middle examples against the rule applied to whole strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from feedlens.llm import fill_in_middle as fim
from tests.llm.helpers import ODD_TEXTS, documents, sentence

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """(n, form, prefix length, middle length, output) of one text."""
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("frame_bytes", [1, 7, fim.FRAME_BYTES])
def test_examples_follow_the_rule_at_any_frame_size(spark, frame_bytes):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["has <P> inside", "<", "<S", "P>", "ends with <", "  x", "x  ", "ééé 🙂 é" * 9]
    texts += ["".join(rng.choice("ab é\n🙂<PSM>") for _ in range(rng.randrange(40))) for _ in range(150)]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "frames")
    made = fim.fill_in_middle(fim.framed_texts(docs, frame_bytes=frame_bytes))
    rows = {r["doc_id"]: r for r in made.collect()}
    digests = {r["doc_id"]: r for r in fim.with_digests(made).collect()}
    assert len(rows) == len(digests) == len(texts)
    assert {r["form"] for r in rows.values()} == {"plain", "spm", "psm"}
    for i, text in enumerate(texts):
        n, form, prefix, middle, output = expected(i, text)
        r = rows[i]
        assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"]) == (n, form, prefix, middle)
        assert b"".join(fim.read_frames(r["example"])).decode() == output
        assert digests[i]["output_sha256"] == sha(output)
        assert digests[i]["restored_sha256"] == sha(text)


def test_only_frames_with_a_cut_are_opened():
    opened = []
    frames = fim.to_frames(b"one two three four five six", bytes, 4)
    parts, chars = fim.cut(frames, [2, 4], bytes, lambda f: opened.append(f) or f)
    assert [b"".join(p) for p in parts] == [b"one two", b" three four", b" five six"]
    assert chars == [7, 18] and len(opened) == 2 < len(frames)


def test_very_long_texts_and_a_huge_word(spark):
    texts = [sentence(random.Random(1), 4_000_000), "é" * 10_000_000, " " * 10_000_000]
    # Ids whose draws make an example of each text.
    ids = [i for i in range(100) if fim.draws(42, i)[2] % 100 < 50][:3]
    got = {r["doc_id"]: r for r in fim.with_digests(fim.fill_in_middle(fim.framed_texts(documents(spark, texts, ids=ids)))).collect()}
    assert [got[i]["n_units"] for i in ids] == [4_000_000, 1, 1]
    for i, text in zip(ids, texts):
        assert got[i]["form"] != "plain" and got[i]["restored_sha256"] == sha(text)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a b c"), (None, "a b c"), (7, "a b c"), (7, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fim.with_digests(fim.fill_in_middle(fim.framed_texts(docs))).collect()
    assert len(got) == 4 and len(set(got)) == 2 and {r["restored_sha256"] for r in got} == {sha("a b c")}
    assert fim.with_digests(fim.fill_in_middle(fim.framed_texts(docs.where("false")))).count() == 0
