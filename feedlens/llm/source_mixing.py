"""Mix document sources to target weights by pivotal dependent rounding.

Each source gets a target number of words.  A document of the source should
then appear target / source size times, which is seldom whole.  The fraction
is rounded so that the source's total stays put: two fractional documents
trade word mass at random until one of them is whole, the other goes on to the
next trade.  Trades run in small cells; what is left of a cell enters the next
level of a reduction tree, so no task holds a source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.corpus import count_words, written

#: Weights given in turn to the sources in code-point order.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Fractional documents settled together in one cell of the reduction tree.
CELL = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    Sources share all words by weight; one that would exceed ``max_copies``
    times its own size stops there and the excess goes to the others by
    weight.  In order of the size a source has per weight, the capped ones
    come first, so one pass of running sums finds the common level.  Works on
    one row per source, the only table here that is ordered as a whole.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn("_n", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") - 1) % len(weights) + 1)
    ranked = ranked.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(max_copies)))
    ranked = ranked.withColumn("_at", F.col("_cap") / F.col("_w"))
    order = Window.orderBy("_at", "_n")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / rest
    leveled = ranked.withColumn("_level", level)
    common = F.min(F.when(F.col("_level") <= F.col("_at"), F.struct("_at", "_n", "_level"))).over(everything)["_level"]
    return leveled.select("source", "source_size",
                          F.least(F.col("_cap"), F.col("_w") * common).alias("target"))


def _uniform(*cols: Column) -> Column:
    """A hashed number in [0, 1)."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _trade(state: Column, b: Column, seed: int) -> Column:
    """Let the carried document and ``b`` trade word mass until one of them is whole.

    The carried one either gains ``up`` words or loses ``down``, with chances
    that leave every expectation as it was.
    """
    a = state["carry"]
    mass_a, mass_b = a["p"] * a["size"], b["p"] * b["size"]
    room_a, room_b = (1 - a["p"]) * a["size"], (1 - b["p"]) * b["size"]
    up, down = F.least(room_a, mass_b), F.least(mass_a, room_b)
    gains = _uniform(a["unit"], b["unit"], F.lit(seed)) * (up + down) < down
    a_whole = F.when(gains, room_a <= mass_b).otherwise(mass_a <= room_b)
    moved = F.when(gains, up).otherwise(-down)
    left = F.when(a_whole, F.struct(b["unit"].alias("unit"), b["size"].alias("size"),
                                    (b["p"] - moved / b["size"]).alias("p"))).otherwise(
        F.struct(a["unit"].alias("unit"), a["size"].alias("size"), (a["p"] + moved / a["size"]).alias("p")))
    settled = F.struct(F.when(a_whole, a["unit"]).otherwise(b["unit"]).alias("unit"),
                       (gains == a_whole).alias("extra"))
    return F.struct(left.alias("carry"), F.array_append(state["settled"], settled).alias("settled"))


def _settle(open_units: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: per (source, cell), the settled documents and the one left over."""
    items = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("_o"), "unit", "size", "p")))
    cells = open_units.groupBy("source", "cell").agg(items.alias("_items"))
    pick = lambda x: F.struct(x["unit"].alias("unit"), x["size"].alias("size"), x["p"].alias("p"))
    start = F.struct(pick(F.col("_items")[0]).alias("carry"),
                     F.array().cast("array<struct<unit:bigint,extra:boolean>>").alias("settled"))
    done = F.aggregate(F.slice("_items", 2, F.size("_items")), start, lambda s, x: _trade(s, x, seed))
    return cells.select("source", "cell", done.alias("_done")).select("source", "cell", "_done.carry", "_done.settled")


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, text_hash, size, source_size, target, copies``,
    one row per input row.  ``copies`` is the whole part of target / source
    size, plus one where the rounding says so; reruns agree whatever the
    partitioning.  A null source is a source of its own, the last in order.
    Documents without words are never taken.  Rows alike in id, source and
    text share one decision.  An empty table gives an empty plan.
    """
    sizes = written(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.xxhash64(F.col(text_col)).alias("text_hash"), count_words(F.col(text_col)).alias("size"),
    ), "mix-sizes")
    targets = written(source_targets(sizes, weights, max_copies), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = sizes.join(targets.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    planned = planned.withColumn("unit", F.xxhash64("doc_id", "source", "text_hash")).withColumn("_rate", rate)

    units = planned.where((F.col("size") > 0) & (F.col("_rate") > F.floor("_rate"))).groupBy("source", "unit").agg(
        F.sum("size").cast("double").alias("size"), F.first(F.col("_rate") - F.floor("_rate")).alias("p"))
    most = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    cells = -(-most // CELL) or 1
    level = _settle(units.withColumn("cell", F.pmod("unit", F.lit(cells))), seed)
    settled = []
    while True:
        level = written(level, "mix-level")
        settled.append(level.select(F.explode("settled").alias("s")).select("s.unit", "s.extra"))
        if cells == 1:
            break
        cells = -(-cells // CELL)
        seed += 1
        level = _settle(level.select("source", "carry.*", F.pmod("cell", F.lit(cells)).alias("cell")), seed)
    last = level.select(F.col("carry.unit").alias("unit"), (F.col("carry.p") >= 0.5).alias("extra"))
    extra = reduce(DataFrame.unionAll, settled, last)
    return planned.join(extra, "unit", "left").select(
        "doc_id", "source", "text_hash", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor("_rate") + F.coalesce(F.col("extra").cast("long"), F.lit(0)))
        .otherwise(0).cast("long").alias("copies"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **plan) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with its own columns."""
    picks = mixing_plan(docs, id_col, text_col, source_col, **plan).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"),
        F.col("copies").alias("_copies")).distinct()
    # The whole row travels as one column, so that no name of the input can clash.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.col(id_col).alias("_doc"),
                       F.col(source_col).alias("_from"), F.xxhash64(F.col(text_col)).alias("_text_hash"))
    same = (F.col("_doc").eqNullSafe(F.col("_id")) & F.col("_from").eqNullSafe(F.col("_source"))
            & (F.col("_text_hash") == F.col("_hash")))
    return rows.join(picks, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
