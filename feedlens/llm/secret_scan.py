"""Find secrets with regular expressions behind a trigram index.

A regular expression that must contain certain letters can only match a text
that holds their trigrams.  The Boolean trigram query of each rule is derived
from its expression; the index stores, beside each document, one bit for every
trigram that some query asks for, so that intersecting postings is a bitwise
AND within the row.  Only documents that satisfy a rule's query are searched
with its expression; a rule without mandatory trigrams searches all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` matches left to right without overlaps; matches whose ``group`` has fewer
    than ``least`` characters are then dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Rules by rank: spans that start together are listed in this order.
BASE_RULES = (
    SecretRule("assign", "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               group=2, least=12),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RULES = BASE_RULES + (
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", "eyJ[A-Za-z0-9_-]{8,}\\.eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]+"),
)

#: A trigram query: every clause must hold; a clause holds if all trigrams of one alternative occur.
Query = list[list[frozenset[str]]]
#: More literal strings than this are not told apart, which only weakens a query.
MOST_STRINGS = 64


def _strings(parsed) -> set[str] | None:
    """All strings that a parsed expression matches, folded to lower case; None if too many to list."""
    found = {""}
    for op, arg in parsed:
        if op is ops.LITERAL:
            each = {chr(arg).lower()}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
            each = {chr(a).lower() for _, a in arg}
        elif op is ops.SUBPATTERN:
            each = _strings(arg[-1])
        elif op is ops.BRANCH:
            parts = [_strings(x) for x in arg[1]]
            each = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and arg[:2] == (0, 1):
            each = _strings(arg[2])
            each = None if each is None else each | {""}
        else:
            each = None
        if each is None or len(found) * len(each) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in each}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams without which ``pattern`` cannot match a text folded to lower case."""
    query: Query = []

    def require(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            query.append(sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}, key=sorted))

    def walk(parsed) -> None:
        run = {""}
        for item in parsed:
            each = _strings([item])
            if each is not None and len(run) * len(each) <= MOST_STRINGS:
                run = {a + b for a in run for b in each}
                continue
            require(run)
            run = {""} if each is None else each
            op, arg = item
            if op is ops.SUBPATTERN:
                walk(arg[-1])
            elif op is ops.MAX_REPEAT and arg[0] > 0:
                walk(arg[2])
        require(run)

    walk(parser.parse(pattern))
    return query


def _postings(folded: Column, trigrams: list[str]) -> list[Column]:
    """Bit columns: bit ``i % 62`` of column ``i // 62`` says whether the text holds trigram ``i``."""
    return [reduce(Column.bitwiseOR, [F.when(F.contains(folded, F.lit(t)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                             for i, t in enumerate(trigrams[at:at + 62])])
            for at in range(0, len(trigrams), 62)]


def _candidate(query: Query, trigrams: list[str]) -> Column:
    """Whether a row's postings satisfy a trigram query."""

    def holds(grams: frozenset[str]) -> Column:
        masks: dict[int, int] = {}
        for g in grams:
            at = trigrams.index(g)
            masks[at // 62] = masks.get(at // 62, 0) | 1 << at % 62
        return reduce(and_, [F.col(f"_grams{k}").bitwiseAND(F.lit(m)) == F.lit(m) for k, m in masks.items()])

    return reduce(and_, [reduce(or_, map(holds, clause)) for clause in query], F.lit(True))


def _spans(kind: int, rule: SecretRule) -> Column:
    """Spans of one rule in code points, from its matches and the pieces of text between them."""
    found = F.arrays_zip(F.slice(f"_pieces{kind}", 1, F.size(f"_matches{kind}")).alias("before"),
                         F.col(f"_matches{kind}").alias("match"), F.col(f"_groups{kind}").alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int>>").alias("out"))

    def step(s: Column, x: Column) -> Column:
        begin = s["at"] + F.length(x["before"])
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("rank"), end.alias("end"))
        out = F.when(F.length(x["part"]) >= rule.least, F.array_append(s["out"], span)).otherwise(s["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    fields = "array<struct<before:string,match:string,part:string>>"
    return F.aggregate(found.cast(fields), start, step, lambda s: s["out"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, rank, end), one row per input row.

    ``rank`` is the rule's place in ``rules``; positions count code points, the
    end is exclusive.  A null or empty text has no spans.  Null ids and
    repeated rows are scanned like others.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({g for q in queries for clause in q for grams in clause for g in grams})
    text = F.coalesce(F.col("_text"), F.lit(""))
    df = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    df = df.select("doc_id", text.alias("_text"), F.lower(text).alias("_folded"))
    df = df.select("doc_id", "_text", *[c.alias(f"_grams{k}") for k, c in enumerate(_postings(F.col("_folded"), trigrams))])
    none = F.array().cast("array<string>")
    parts = []
    for k, (rule, query) in enumerate(zip(rules, queries)):
        may = _candidate(query, trigrams)
        pattern = F.lit(rule.pattern)
        parts += [
            F.when(may, F.regexp_extract_all("_text", pattern, F.lit(0))).otherwise(none).alias(f"_matches{k}"),
            F.when(may, F.regexp_extract_all("_text", pattern, F.lit(rule.group))).otherwise(none).alias(f"_groups{k}"),
            F.when(may, F.split("_text", rule.pattern)).otherwise(none).alias(f"_pieces{k}"),
        ]
    df = df.select("doc_id", *parts)
    return df.select("doc_id", F.array_sort(F.concat(*[_spans(k, r) for k, r in enumerate(rules)])).alias("spans"))


def span_text(spans: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")
