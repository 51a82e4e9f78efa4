"""Deal documents into shards that hold alike many bytes, tokens and rows.

Vector bin packing: groups of equal texts are placed one by one, largest first,
each where the dot product of its size vector with the shard's free capacity is
highest.  Only groups that matter for the balance are placed by themselves;
small ones are placed by the cell their hash falls into.  The table that the
placement works on is therefore bounded by the number of shards, whatever the
number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.corpus import count_words, written

#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Cells of small groups for each shard: the balance is as fine as a cell.
CELLS_PER_SHARD = 128
#: Parts in which the rows of a widespread text are numbered, and dealt out if the text exceeds a shard.
PARTS = 32


#: What bytes, tokens and rows weigh in the dot product: shards must hold equal bytes, the others follow.
WEIGHTS = (1000.0, 1.0, 1.0)


def place(items: np.ndarray, n_shards: int, weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """The shard of each size vector (shares of the whole), largest first by highest dot product."""
    free = np.full((n_shards, items.shape[1]), 1.0 / n_shards)
    shard = np.zeros(len(items), dtype=np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        shard[i] = int(np.argmax(free @ (items[i] * weights)))
        free[shard[i]] -= items[i]
    return shard


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, tokens, text_crc32, shard, slot``, one row per input row.

    Slots number the rows of a shard from 0 without gaps.  Equal texts share a
    shard, unless they make up more than a shard's fair share; then they are
    dealt out in parts.  Null texts count as empty.  Null ids and repeated rows
    are placed like others.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        count_words(F.col(text_col)).alias("tokens"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ), "shard-sizes")
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count("*")).first()
    whole = [float(x or 1) or 1.0 for x in total]
    cells = n_shards * CELLS_PER_SHARD

    shares = [F.col(c) / F.lit(t) for c, t in zip(("_size", "_tokens", "_rows"), whole)]
    groups = rows.groupBy("text_hash").agg(
        F.sum("size").alias("_size"), F.sum("tokens").alias("_tokens"), F.count("*").alias("_rows"))
    # At most three times ``cells`` groups can hold such a share of the bytes, tokens or rows.
    large = written(groups.where(F.greatest(*shares) >= 1.0 / cells).select(
        "text_hash", F.when(F.greatest(*shares) >= 8.0 / cells, PARTS).otherwise(1).alias("_parts")), "shard-large")
    celled = rows.join(F.broadcast(large), "text_hash", "left").select(
        *rows.columns,
        F.col("_parts").isNotNull().alias("_alone"),
        F.when(F.col("_parts").isNotNull(), F.col("text_hash"))
        .otherwise(F.pmod("text_hash", F.lit(cells))).alias("_cell"),
        F.when(F.col("_parts") > 1, F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)))
        .otherwise(0).cast("int").alias("_part"),
    )
    found = celled.groupBy("_alone", "_cell", "_part").agg(
        F.sum("size").alias("_size"), F.sum("tokens").alias("_tokens"), F.count("*").alias("_rows")
    ).orderBy("_alone", "_cell", "_part").collect()

    parts = np.array([[r["_size"], r["_tokens"], r["_rows"]] for r in found], dtype=float).reshape(-1, 3) / whole
    first = [i for i, r in enumerate(found) if i == 0 or found[i - 1][:2] != r[:2]]
    unit = np.zeros(len(found), dtype=np.int64)
    unit[first[1:]] = 1
    unit = np.cumsum(unit)
    if found:
        sums = np.add.reduceat(parts, first)
        split = sums.max(axis=1)[unit] > 1.0 / n_shards
        unit = np.unique(np.where(split, len(unit) + np.arange(len(unit)), unit), return_inverse=True)[1]
    sums = np.zeros((int(unit.max(initial=-1)) + 1, 3))
    np.add.at(sums, unit, parts)
    shard = place(sums, n_shards)[unit] if found else unit

    start, filled = [], [0] * n_shards
    for r, s in zip(found, shard):
        start.append(filled[s])
        filled[s] += r["_rows"]
    placed = docs.sparkSession.createDataFrame(
        [(r["_alone"], r["_cell"], r["_part"], int(s), at) for r, s, at in zip(found, shard, start)],
        "_alone boolean, _cell bigint, _part int, shard int, _start bigint")
    order = Window.partitionBy("_alone", "_cell", "_part").orderBy("doc_id", "text_hash")
    numbered = celled.withColumn("_n", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(placed), ["_alone", "_cell", "_part"]).select(
        "doc_id", "size", "tokens", "text_crc32", "shard", (F.col("_start") + F.col("_n")).cast("long").alias("slot"))
