"""Near-duplicate documents: word shingle sets with a Jaccard similarity over a threshold.

Parity sketches: the shingles of a document are dealt into blocks by hash and each
block keeps the XOR of its shingles' hashes.  A shingle that only one of two
documents has changes one block, so the number of blocks that differ is a lower
bound for the symmetric difference of the sets.  The threshold bounds that
difference in each band of sizes, which leaves blocks that must be equal: documents
of a band meet on equal blocks, and pairs that meet are verified on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.components import components
from feedlens.llm.corpus import written
from feedlens.llm.hashed import FOLDED_CODES, Runs, mixed, pieces, word_bounds, word_codes

SHINGLE = 5
#: Similarity from which documents are linked, in hundredths.
THRESHOLD = 75
#: Sizes below this form the first band; each further band doubles.
FIRST_BAND = 48
#: Blocks that stay equal on average between two documents of a band at the very threshold.  The chance
#: that none does, so that the pair goes unseen, is about exp(-20).
SPARE = 20
#: Each member of a group with an equal block is compared to its first member and so many before it.
BEFORE = 4
#: 64-bit numbers in the bit sketch that pairs of a crowded family are compared by before their sets are.
PARITY_WORDS = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    starts, ends, first = word_bounds(data, offsets)
    runs = Runs(word_codes(data, starts, ends, FOLDED_CODES))
    every = runs.of_length(size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(every[a:b - size + 1])
        else:
            yield runs.of(np.array([a]), np.array([b])) if b > a else every[:0]


@cache
def blocks_of_band(band: int, threshold: int = THRESHOLD) -> int:
    """Blocks of a band's sketches: enough that at the threshold ``SPARE`` stay equal."""
    if band == 0:
        return 1024
    largest = FIRST_BAND * 2 ** band
    differ = 2 * largest * (100 - threshold) / (100 + threshold)
    m = 16
    while m * math.exp(-differ / m) < SPARE:
        m = m + 1 + m // 64
    return m


def bands_of(n: int, threshold: int = THRESHOLD) -> list[int]:
    """The band of a set size, and the next one if larger sets there can be similar."""
    band = max(0, int(n // FIRST_BAND).bit_length())
    return [band, band + 1] if 100 * n >= threshold * FIRST_BAND * 2 ** band else [band]


def sketch(shingles: np.ndarray, threshold: int = THRESHOLD) -> np.ndarray:
    """Hashes of (band, block, parity) for every filled block."""
    out = []
    for band in bands_of(len(shingles), threshold):
        block = (shingles >> np.uint64(32)) % np.uint64(blocks_of_band(band, threshold))
        order = np.argsort(block)
        block = block[order]
        at = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        parity = np.bitwise_xor.reduceat(shingles[order], at)
        out.append(mixed(parity ^ mixed(block[at] + np.uint64(band << 32) + np.uint64(1))))
    return np.concatenate(out)


def _sketches(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(1)):
                ids = batch.column(0).slice(row, end - row)
                sizes, prints, sketches, seen = [], [], [], set()
                for named, shingles in zip(ids.is_valid().to_pylist(), shingle_sets(data, offsets)):
                    sizes.append(len(shingles))
                    prints.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                    # Equal sets in one piece need one sketch; rows without an id need none.
                    fresh = named and len(shingles) and prints[-1] not in seen
                    sketches.append(sketch(shingles, threshold).view(np.int64) if fresh else None)
                    if named:
                        seen.add(prints[-1])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                     pa.array(sketches, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "print", "sketch"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in pieces(batch.column(1)):
            sets = list(shingle_sets(data, offsets))
            prints = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["print", "shingles"])


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            sets = [np.frombuffer(v.as_buffer(), dtype=np.int64) for v in part.column(1)]
            prints = np.repeat(part.column(0).to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(np.concatenate(sets))], names=["print", "shingle"])


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bit sketches: each shingle flips one bit, so sets differ in at least as many shingles as sketches do in bits."""
    for batch in batches:
        sets = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in batch.column(1)]
        n_bits = np.uint64(64 * PARITY_WORDS)
        odd = [np.packbits(np.bincount((s % n_bits).astype(np.int64), minlength=int(n_bits)) & 1).view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(odd, pa.list_(pa.int64()))], names=["print", "parity"])


def _similar(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= threshold * (len(both) - common))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])
    return run


def _sets_of(wanted: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``print, shingles`` for the prints in ``wanted``, each taken from the first document that has it."""
    texts = docs.join(nodes.join(wanted, "print").select(F.col("node").alias("doc_id")).distinct(), "doc_id")
    return written(texts.select("doc_id", "text").mapInArrow(_sets, "print bigint, shingles binary").join(
        wanted, "print", "left_semi").dropDuplicates(["print"]), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """The pairs of set prints that are similar enough, as links between their first documents."""
    filled = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    similar = filled.mapInArrow(_similar(threshold), "a bigint, b bigint")
    names = nodes.select("print", "node")
    return similar.join(names.toDF("a", "_a"), "a").join(names.toDF("b", "_b"), "b").select(
        F.col("_a").alias("a"), F.col("_b").alias("b"))


def _crowded_pairs(family: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``a, b`` of a family's sets that lie in different components and may still be similar.

    ``family`` holds the ``print, component, size`` of each set.  Edited copies of one text share most of it, so
    what they share says little, and sets meet on their rarest shingles first.  With all shingles in one order,
    rarest first, two sets share at most what follows their first meeting; where that is too little in either,
    the meeting is dropped.  A set's most common shingles can never be such a first meeting and are left out.
    Bit sketches then rule out pairs that differ in more bits than similar sets may differ in shingles.
    """
    family = family.join(sets.mapInArrow(_parities, "print bigint, parity array<bigint>"), "print")
    single = sets.mapInArrow(_single_shingles, "print bigint, shingle bigint")
    spread = single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    commonest_first = Window.partitionBy("print").orderBy(F.desc("n"), "shingle")
    ranked = single.join(spread, "shingle").withColumn("left", F.row_number().over(commonest_first))
    first = written(ranked.join(family, "print").where(100 * F.col("left") >= threshold * F.col("size")).select(
        "shingle", "print", "component", "size", "left", "parity"), "rarest-shingles")
    bits = sum(F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_WORDS))
    sizes = F.col("size_a") + F.col("size_b")
    return first.toDF("shingle", "a", "c", "size_a", "left_a", "parity_a").join(
        first.toDF("shingle", "b", "d", "size_b", "left_b", "parity_b"), "shingle").where("a < b AND c != d").where(
        (100 + threshold) * F.least("left_a", "left_b") >= threshold * sizes).where(
        (100 + threshold) * bits <= (100 - threshold) * sizes).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``, one row per input row.

    Texts are folded to lower case (A-Z only); documents whose sets of five-word
    shingles have a Jaccard similarity of ``threshold`` hundredths or more are
    linked, and ``component_id`` is the smallest id that links reach.  Documents
    without words are linked with nothing.  Rows with equal ids count as one
    document.  A row without an id has a null component and links nothing.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = written(docs.mapInArrow(_sketches(threshold), "doc_id bigint, n_shingles bigint, print bigint, sketch array<bigint>"),
                       "sketches")
    nodes = written(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("size")), "sets")

    # Distinct sets in each group with an equal block, in the order of their prints.
    group = Window.partitionBy("block").orderBy("print")
    whole = Window.partitionBy("block")
    members = sketched.where("doc_id IS NOT NULL").select("print", F.explode("sketch").alias("block")).withColumn(
        "before", F.lag("print").over(group)).where("before IS NULL OR before != print")
    near = [F.lag("print", k).over(group) for k in range(1, BEFORE + 1)]
    members = members.select("block", "print", F.array(F.first("print").over(group), *near).alias("others"),
                             F.count("*").over(whole).alias("n")).where("n > 1")
    members = written(members.select("block", "print", F.array_distinct(F.array_compact(F.array_remove("others", F.col("print")))).alias("others"),
                                     (F.col("n") > BEFORE + 2).alias("crowded")), "members")
    met = members.select(F.explode("others").alias("a"), F.col("print").alias("b")).groupBy("a", "b").count()
    met = written(met.where("count > 1").select("a", "b"), "pairs")
    wanted = met.select(F.col("a").alias("print")).unionAll(met.select("b")).distinct()
    links = written(_verified(met, _sets_of(wanted, docs, nodes), nodes, threshold), "links")
    found = components(links)

    # Crowded groups compare only neighbours.  Where such a group still holds several components, each of its
    # documents may have links to the others: together they form a family that is searched for those.
    crowded = written(members.where("crowded").select("block", "print").join(nodes, "print").join(found, "node", "left").select(
        "block", "print", "size", F.coalesce("component", "node").alias("component")), "crowded")
    mixed = crowded.groupBy("block").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    family = written(crowded.join(mixed, "block", "left_semi").groupBy("print").agg(
        F.first("component").alias("component"), F.first("size").alias("size")), "family")
    sets = _sets_of(family.select("print"), docs, nodes)
    more = written(_verified(written(_crowded_pairs(family, sets, threshold), "pairs"), sets, nodes, threshold), "links")
    if not more.isEmpty():
        found = components(links.unionAll(more))

    named = nodes.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    alone = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("doc_id"))
    return sketched.select("doc_id", "n_shingles", "print").join(named, "print", "left").select(
        "doc_id", "n_shingles", alone.alias("component_id"))


def first_of_each_group(docs: DataFrame, threshold: int = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Sources may number their documents independently: rows with equal ids are one
    document only if their texts are equal too, and of such rows one stays.  Rows
    without an id all stay.
    """
    # The whole row travels as one column, so that no name of the input can clash.
    named = docs.where(F.col(id_col).isNotNull()).select(
        F.struct(*[docs[c] for c in docs.columns]).alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
        F.xxhash64(id_col, text_col).alias("_key"))
    groups = near_duplicates(named, threshold, "_key", "_text").select(F.col("doc_id").alias("_key"), "component_id")
    first = groups.distinct().join(named.select("_key", "_id"), "_key").groupBy("component_id").agg(
        F.min(F.struct("_id", "_key"))["_key"].alias("_key"))
    kept = named.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
    return kept.unionAll(docs.where(F.col(id_col).isNull()))
