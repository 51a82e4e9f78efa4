"""Quality rules kept as a ledger: measure once, store failure bits, decide later.

Every rule is evaluated once per document.  The ledger holds the measurements
and one bit per failed rule, so that a new policy (a set of rules) or an
ablation (what a rule alone rejects) needs only bitwise operations on the
ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.corpus import SEPARATORS, bound, words


@dataclass(frozen=True)
class Rule:
    """A named rule; ``failed`` is an SQL condition over the measurements."""

    name: str
    failed: str


#: A rule's bit is its position here: append new rules, never reorder them.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 10 * n_words"),
    Rule("shouting", "100 * n_upper > 30 * word_chars"),
    Rule("repeated_lines", "100 * n_dup_lines > 60 * n_lines"),
)

#: Rules of each policy version.
POLICIES = {
    1: ("too_short", "repetitive"),
    2: ("too_short", "repetitive", "symbols", "shouting", "repeated_lines"),
}

BASE_POLICY, CURRENT_POLICY = 1, 2


def policy_mask(names: Iterable[str]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(RULES)}
    return sum(bits[name] for name in set(names))


def measured(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The measurements behind the rules, one row per document.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text, the first occurrence included.  Windows are
    sorted by a 64-bit hash next to their position, so that repeated ones are
    neighbours and the cost is n log n even for a very long text.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    df = docs.select(F.struct(*keep).alias("_keep"), F.col(text_col).alias("_text"))
    df = df.select(
        "_keep",
        words(text).alias("_words"),
        F.length(F.translate(text, SEPARATORS, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_upper"),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SEPARATORS))) > 0).alias("_lines"),
    )
    return df.select(
        "_keep.*", F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        "n_upper", F.size("_lines").cast("long").alias("n_lines"),
    )


def repeated_words(w: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the array ``w``."""
    def windows(w: Column) -> Column:
        return F.when(F.size(w) >= 4, F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i"))))

    def repeated_at(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda p, j: F.least(F.coalesce(F.get(at, j + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0), lambda a, x: a + x)

    found = bound(F.sort_array(bound(w, windows)), lambda s: bound(repeated_at(s), covered))
    return F.coalesce(found, F.lit(0)).cast("long")


def failure_bits() -> Column:
    """One bit for each failed rule."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def passes(policy: int, failures: str = "failures") -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("long")) == 0


def quality_ledger(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measurements and failure bits of every document, one row per input row.

    A null, empty or blank text has no words and fails ``too_short``.  Null
    ids and repeated rows are measured like any other row; columns not named
    in ``keep`` are ignored.
    """
    return measured(docs, text_col, keep).withColumn("failures", failure_bits())


def passing_documents(docs: DataFrame, policy: int = CURRENT_POLICY, text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), docs[text_col].alias("_text"))
    return quality_ledger(rows, "_text", ("_row",)).where(passes(policy)).select("_row.*")


def ablation(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its failure bits, of which there are at
    most two to the number of rules.
    """
    mask = policy_mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if r.name in POLICIES[policy]])
    each = counts.select("bits", "count", F.explode(rules).alias("r"))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )
