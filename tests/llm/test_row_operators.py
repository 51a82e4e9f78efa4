"""Operators that work on one document at a time, against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest

from feedlens.llm import quality_rules, queries, secret_scan, surrogates, token_counts, tokenizer
from tests.llm.helpers import ODD_TEXTS, WORD, documents, sentence


def brute_quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def quality_texts():
    rng = random.Random(5)
    texts = ODD_TEXTS + [sentence(rng, rng.randrange(1, 400), rng.choice([2, 8, 300])) for _ in range(80)]
    return texts + ["a b c " * 20_000, "x" * 50_000, "#a %b |\n#a %b |\n" * 30]


def test_quality_measurements(spark, tmp_path):
    texts = quality_texts()
    path = str(tmp_path)
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.document_quality(spark, path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                r["base_failed"]) == brute_quality(text), text and text[:50]
        assert not (r["base_failed"] and r["kept"])


def test_quality_verdicts_and_ablation(spark):
    rng = random.Random(6)
    clean = [sentence(rng, 200, 5000) for _ in range(5)]
    loud = sentence(rng, 200, 5000).upper()
    marked = " ".join(w + "###" for w in sentence(rng, 200, 5000).split())
    ledger = quality_rules.quality_ledger(documents(spark, clean + ["QUITE LOUD " + loud.replace("W", "WORD"), marked, "short"]))
    kept = [r[0] for r in ledger.where(quality_rules.passes(2)).select("doc_id").collect()]
    assert sorted(kept) == [0, 1, 2, 3, 4]
    found = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(ledger).collect()}
    assert found == {"too_short": (1, 1), "repetitive": (0, 0), "symbols": (1, 1), "shouting": (1, 1),
                     "repeated_lines": (0, 0)}


ASSIGN = re.compile(r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")


def brute_secrets(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def secret_texts():
    # Credentials below are invented for the test.
    rng = random.Random(7)
    parts = ["password = ", "PassWord:", "api_key='", "apikey=", "token", "secret=", "=", ":", "'", " ", "é", "🙂", "\n",
             "AKIA", "ABCDEFGH12345678", "deadbeefdeadbeef", "0123456789", "abcdefghijkl", "x", "AKIAAKIA",
             "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9, "eyJabcdefgh12.eyJabcdefgh12.x"]
    return ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)]


def test_secrets(spark, tmp_path):
    texts = secret_texts()
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    kinds = ("assign", "access", "hex")
    for i, text in enumerate(texts):
        found = brute_secrets(text)
        joined = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in found)
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), (text, joined, rows[i]["spans"])
        assert [rows[i][f"n_{k}"] for k in kinds] == [sum(f[1] == n for f in found) for n in range(3)]
        assert set(filter(None, joined.split(","))) <= set(rows[i]["spans"].split(","))
        for name, sign in (("private_key", "PRIVATE KEY-----"), ("code_host", "ghp_a1B2"), ("web_token", ".eyJabcdefgh12.x")):
            assert (name in rows[i]["spans"]) == (sign in (text or "")), text


def test_trigram_queries():
    grams = lambda s: frozenset(s[i:i + 3] for i in range(len(s) - 2))
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []
    assert secret_scan.trigram_query("AKIA[A-Z0-9]{14,}") == [[grams("akia")]]
    assert secret_scan.trigram_query("(abcd|xyz)+q?") == [[grams("abcd"), grams("xyz")]]
    assert secret_scan.trigram_query("ab?cde") == [[grams("abcde"), grams("acde")]]


def test_surrogates(spark):
    # Invented people, addresses and numbers.
    texts = ["Write to jo.doe@mail.com or JO.DOE@MAIL.COM now.", "Call +1 (555) 555-0199!! or +1!! (555)!! 555-0199.",
             "From 10.20.30.40, card 4111 1111 1111 1111 and 4111111111111111.", "Mrs. Ada Lane met Mr. Lane.",
             "г-н Иванов", "nothing here 3.14 and 2.0.", None, "", "jo.doe@mail.com"] + [f"u{i}@site.org" for i in range(300)]
    docs = documents(spark, texts).withColumnRenamed("lang", "entity")
    out = {r["doc_id"]: r for r in surrogates.pseudonymized(docs, "k").collect()}
    assert surrogates.pseudonymized(docs, "k").columns == docs.columns + ["n_entities"]
    a, b = re.findall(r"\S+@\S+", out[0]["text"])
    assert a.lower() == b.lower() and b.isupper() and a.endswith(".example") and len(a.split("@")[0]) == 6
    assert out[8]["text"] == a
    digits = [re.sub(r"\D", "", x) for x in re.split(" or ", out[1]["text"])]
    assert digits[0] == digits[1] != "15555550199" and digits[0][0] == "1" and "!! (" in out[1]["text"]
    ip = re.search(r"\d+\.\d+\.\d+\.\d+", out[2]["text"])[0]
    assert ip != "10.20.30.40" and all(0 < int(x) < 256 for x in ip.split("."))
    spaced, plain = re.search(r"card (.*) and (.*)\.", out[2]["text"]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and len(plain) == 16
    ada = re.fullmatch(r"Mrs\. (\w+a) (\w+) met Mr\. (\w+)\.", out[3]["text"])
    assert ada and ada[2] == ada[3] != "Lane"
    assert re.fullmatch(r"г-н [А-Я][а-я]+", out[4]["text"]) and "Иванов" not in out[4]["text"]
    assert [out[i]["text"] for i in (5, 6, 7)] == texts[5:8]
    assert len({out[i]["text"] for i in range(9, 309)}) == 300
    assert [out[i]["n_entities"] for i in (0, 5, 6, 7)] == [2, 0, 0, 0]


def test_forms_of_personal_data(spark):
    # Invented people, addresses and numbers.
    forms = ["(555) 123-4567", "555-123-4567", "1-555-123-4567", "+15551234567", "+33 6 12 34 56 78", "+49 30 12345678", "030 12345678",
             "06 12 34 56 78", "+33 12 34 56 78 90", "3782 822463 10005", "378282246310005", "4222222222222", "6212345678901232",
             "6212 3456 7890 1234 569", "2001:db8:0:1:2:3:4:5", "fe80::1ff:fe23:4567:890a", "::ffff:10.20.30.40", "Dr. Ada Lane", "Prof Lane"]
    plain = ["On 01-02-2024 10:30 and 2024-01-15", "1700000000000 ms", "3782 822463 10006", "a::b and std::dec at 12:30:45", "ISBN 978-3-16-148410-0"]
    out = {r["doc_id"]: r for r in surrogates.pseudonymized(documents(spark, [f"see {x}, ok" for x in forms] + plain), "k").collect()}
    for i, form in enumerate(forms):
        new = out[i]["text"]
        assert out[i]["n_entities"] == 1 and new.startswith("see ") and new.endswith(", ok"), (form, new)
        assert not set(re.findall(r"\w{4,}", form)) & set(re.findall(r"\w{4,}", new)) - {"Prof", "2001"}, (form, new)
    assert [out[i]["text"][:7] for i in (3, 4, 5)] == ["see +1" + out[3]["text"][6], "see +33", "see +49"]
    assert [out[len(forms) + i]["text"] for i in range(len(plain))] == plain
    both = surrogates.pseudonymized(documents(spark, ["Prof. Dr. Ada Lane"]), "k").first()
    assert both["text"].startswith("Prof. Dr. ") and "Lane" not in both["text"] and "Ada" not in both["text"]


def test_surrogates_that_meet_are_drawn_again(spark):
    # Short names leave few first surrogates, so some of these invented addresses meet.
    texts = [f"{a}{b}@{c}.io" for a in "abcdefghij" for b in "klmnopqrst" for c in "xyz"]
    out = [r["text"] for r in surrogates.pseudonymized(documents(spark, texts), "k").collect()]
    assert len(set(out)) == len(texts)


def test_short_formats_with_too_few_surrogates(spark):
    # Invented: 10,000 addresses of a form that has 100 surrogates of its own length.
    domains = ["".join(x) for x in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=3), 1000)]
    texts = [f"{i % 10}@2.{domains[i // 10]}" for i in range(10_000)]
    docs = documents(spark, texts)
    assert surrogates.pseudonymized(docs, "k").select("text").distinct().count() == len(texts)


def test_a_surname_has_one_surrogate_everywhere(spark):
    # Invented people: enough of them that some first surrogates meet.
    names = ["N" + "".join(x) for x in itertools.islice(itertools.product("abcdefghij", repeat=4), 3000)]
    texts = [f"Mr. {n} and Mrs. Ada {n} and Dr. {n}" for n in names]
    found = [re.fullmatch(r"Mr\. (\w+) and Mrs\. (\w+) (\w+) and Dr\. (\w+)", r["text"]).groups()
             for r in surrogates.pseudonymized(documents(spark, texts), "k").collect()]
    assert all(a == c == d for a, _, c, d in found)
    assert len({f[0] for f in found}) == len(texts) and len({f[1] for f in found}) == 1


def test_a_very_long_address(spark):
    text = "x@a" + ".b" * 100_000
    r = surrogates.pseudonymized(documents(spark, [f"to {text} now"]), "k").first()
    assert r["n_entities"] == 1 and r["text"].endswith(".example now") and len(r["text"]) > 200_000


def test_token_counts(spark):
    import base64

    import tiktoken

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    vocabulary = tokenizer.read_vocabulary()
    texts = ODD_TEXTS + ["Two lines\nof text\n\n\n with spaces  \n", "é" * 500 + "\n🙂\n"]
    rows = {r["doc_id"]: r for r in token_counts.section_token_counts(documents(spark, texts), vocabulary).collect()}
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    encoding = tiktoken.Encoding("test", pat_str=tokenizer.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, text in enumerate(texts):
        if text is None:
            assert tuple(rows[i])[1:] == (0, 0, 0, [])
            continue
        tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
        sections = re.findall(rb"[^\n]*\n|[^\n]+$", text.encode()) or [b""]
        lines, at, crossing = [0] * len(sections), 0, 0
        data = text.encode()
        for token in tokens:
            lines[data[:at].count(b"\n")] += 1
            crossing += b"\n" in token[:-1]
            at += len(token)
        assert rows[i]["section_tokens"] == lines, text
        assert (rows[i]["n_tokens"], rows[i]["n_sections"], rows[i]["n_crossing"]) == (len(tokens), len(lines), crossing)


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert quality_rules.quality_ledger(empty).count() == 0
    assert secret_scan.find_secrets(empty).count() == 0
    assert surrogates.pseudonymized(empty, "k").count() == 0
