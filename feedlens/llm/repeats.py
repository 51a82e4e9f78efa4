"""Windows that already occur in an earlier document, found through shared anchors.

A text is a row of units (words or bytes).  Of all seeds (short runs of units)
inside a window, the one with the smallest hash is the window's anchor, so equal
windows have equal anchors at equal places.  Windows next to each other mostly
share their anchor; such a group is a cell, and a document has one entry per cell
instead of one per window.

1. Cells meet on their anchor.  A cell whose whole extent also occurs in an
   earlier document repeats with all its windows.
2. Cells that share an anchor but differ further out are compared window by
   window.  Only the first document of each extent takes part, since the others
   repeat already.

Only hashes travel, many to a row: a document gets back the hashes of its repeated
cells and windows, and they are found again in its text when it is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.corpus import written
from feedlens.llm.hashed import Runs, mixed, pieces

#: Turns a piece of text into the codes of its units and the number of units before each row.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
#: Entries that meet in one place travel together; there are so many places for each shuffle partition.
PLACES = 4
PACKED = "place int, anchor array<int>, extent array<bigint>, doc_id array<bigint>"


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cells_of(codes: np.ndarray, first: np.ndarray, window: int, seed: int):
    """Cells of a piece: first window, last window, hash of the anchor, hash of the extent; and the runs' hashes."""
    runs = Runs(codes)
    if len(codes) < window:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64), runs
    seeds = runs.of_length(seed)
    # The leftmost of equal seeds is the anchor.
    ranked = (seeds & HIGH) | np.arange(len(seeds), dtype=np.uint64)
    anchor = (least_in_window(ranked, window - seed + 1) & LOW).astype(np.int64)
    row_end = np.repeat(first[1:], np.diff(first))[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + window <= row_end)
    anchor = anchor[start]
    new = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))) if len(start) else start
    last = np.concatenate((new[1:], [len(start)]))[:len(new)] - 1
    begin, end = start[new], start[last]
    return begin, end, mixed(seeds[anchor[new]]), runs.of(begin, end + window), runs


def _packed(doc: np.ndarray, anchor: np.ndarray, extent: np.ndarray, places: int) -> pa.RecordBatch:
    """One row for each place where entries of a piece meet others.

    An entry that an earlier document of the same piece already covers is settled:
    it goes to a place of its document's own, below zero.  So a passage that
    countless documents share sends one entry per piece to where its copies meet.
    """
    order = np.lexsort((doc, extent))
    doc, anchor, extent = doc[order], anchor[order], extent[order]
    new = np.concatenate(([True], extent[1:] != extent[:-1]))[:len(doc)]
    lead = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(doc) else doc
    place = ((anchor >> np.uint64(32)) % np.uint64(places)).astype(np.int32)
    place = np.where(lead < doc, -1 - doc % places, place).astype(np.int32)
    once = np.flatnonzero(new | np.concatenate(([True], doc[1:] != doc[:-1]))[:len(doc)])
    order = once[np.lexsort((doc[once], place[once]))]
    place = place[order]
    cuts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))[:len(place)])
    offsets = pa.array(np.append(cuts, len(place)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (
        (anchor[order] & LOW).astype(np.uint32).view(np.int32), extent[order].view(np.int64), doc[order])]
    return pa.RecordBatch.from_arrays([pa.array(place[cuts]), *lists], names=["place", "anchor", "extent", "doc_id"])


def _cells(units: Units, window: int, seed: int, places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in pieces(batch.column(1)):
                codes, first = units(data, offsets)
                start, _, anchor, extent, _ = cells_of(codes, first, window, seed)
                yield _packed(ids[row:end][np.searchsorted(first, start, side="right") - 1], anchor, extent, places)
    return run


def _among(hashes: np.ndarray, doc: np.ndarray, listed: pa.Array) -> np.ndarray:
    """Which hashes are listed for their own document."""
    counts = np.diff(listed.offsets.to_numpy()) if len(listed) else np.zeros(0, dtype=np.int64)
    wanted = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    found = np.zeros(len(hashes), dtype=bool)
    if len(wanted) and len(hashes):
        own = mixed(np.arange(1, len(counts) + 1, dtype=np.uint64))
        wanted, hashes = wanted ^ np.repeat(own, counts), hashes ^ own[doc]
        # A small table rules most out before the exact look.
        seen = np.zeros(1 << 20, dtype=bool)
        seen[wanted >> np.uint64(44)] = True
        maybe = np.flatnonzero(seen[hashes >> np.uint64(44)])
        found[maybe] = np.isin(hashes[maybe], wanted)
    return found


def _filled(listed: pa.Array) -> pa.Array:
    """A list column with empty lists for nulls, without an offset."""
    return pa.concat_arrays([listed.fill_null(pa.scalar([], listed.type))])


def _windows(units: Units, window: int, seed: int, places: int):
    """The single windows of the cells in column ``open`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in pieces(batch.column(1)):
                codes, first = units(data, offsets)
                start, last, _, extent, runs = cells_of(codes, first, window, seed)
                doc = np.searchsorted(first, start, side="right") - 1
                cell = np.flatnonzero(_among(extent, doc, _filled(batch.column(2).slice(row, end - row))))
                n = last[cell] - start[cell] + 1
                at = np.repeat(start[cell] - np.cumsum(n) + n, n) + np.arange(n.sum())
                each = runs.of(at, at + window)
                yield _packed(ids[row:end][np.repeat(doc[cell], n)], each, each, places)
    return run


def repeated_windows(docs: DataFrame, units: Units, window: int, seed: int) -> DataFrame:
    """Hashes of what also starts in a document with a smaller id: ``doc_id, cells, windows``.

    ``docs`` has the columns ``doc_id`` (long) and ``text``.  Rows without an id take
    no part.  Rows with equal ids do not repeat each other.
    """
    places = PLACES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Keys that differ most come first, since sorting compares by the first key wherever it can.
    same, near = Window.partitionBy("anchor", "place", "extent"), Window.partitionBy("anchor", "place")
    repeats = (F.col("place") < 0) | (F.min("doc_id").over(same) < F.col("doc_id"))

    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    cells = known.mapInArrow(_cells(units, window, seed, places), PACKED).repartition("place").select(
        "place", F.inline(F.arrays_zip("anchor", "extent", "doc_id"))).withColumn("repeats", repeats).withColumn(
        "open", ~F.col("repeats") & (F.min("extent").over(near) != F.max("extent").over(near)))
    cells = written(cells.where("repeats OR open").select("doc_id", "extent", "repeats"), "cells")

    unclear = cells.where("NOT repeats").groupBy("doc_id").agg(F.collect_list("extent").alias("open"))
    # A left join, as in the cut that follows, so that both read one shuffle of the texts.
    single = docs.join(unclear, "doc_id", "left").select("doc_id", "text", "open").mapInArrow(
        _windows(units, window, seed, places), PACKED).drop("anchor").repartition("place").select(
        "place", F.inline(F.arrays_zip("extent", "doc_id")))
    single = single.withColumn("repeats", (F.col("place") < 0) | (
        F.min("doc_id").over(Window.partitionBy("extent", "place")) < F.col("doc_id"))).where("repeats")
    found = cells.where("repeats").select("doc_id", "extent", F.lit(True).alias("whole")).unionAll(
        single.select("doc_id", "extent", F.lit(False)))
    return found.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("whole"), F.col("extent"))).alias("cells"),
        F.collect_list(F.when(~F.col("whole"), F.col("extent"))).alias("windows"))


def covered(texts: pa.Array, cells: pa.Array, windows: pa.Array, units: Units, window: int, seed: int) -> Iterator[np.ndarray]:
    """For each text, which of its units lie in a listed cell or window."""
    cells, windows = _filled(cells), _filled(windows)
    for row, end, data, offsets in pieces(texts):
        codes, first = units(data, offsets)
        start, last, _, extent, runs = cells_of(codes, first, window, seed)
        doc = np.searchsorted(first, start, side="right") - 1
        whole = _among(extent, doc, _filled(cells.slice(row, end - row)))
        depth = np.zeros(len(codes) + 1, dtype=np.int32)
        np.add.at(depth, start[whole], 1)
        np.add.at(depth, last[whole] + window, -1)
        single = _filled(windows.slice(row, end - row))
        if len(single.flatten()):
            cell = np.flatnonzero(~whole)
            n = last[cell] - start[cell] + 1
            at = np.repeat(start[cell] - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = at[_among(runs.of(at, at + window), np.repeat(doc[cell], n), single)]
            np.add.at(depth, at, 1)
            np.add.at(depth, at + window, -1)
        gone = np.cumsum(depth[:-1]) > 0
        yield from (gone[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist()))
