"""Ranked lexical search over bit-sliced signatures.

The index keeps documents in blocks.  A block stores, for each bit of its documents'
Bloom signatures, one bitmap with a bit per document, and beside them the documents'
terms.  A query ANDs the bitmaps of each of its terms, which may find a term in too many
documents but never misses one, and adds up the terms' weights: an upper bound of
every document's score.  Only documents whose bound reaches the best scores
found so far are scored exactly from their terms.

Terms are runs of letters, digits and non-ASCII characters, with A-Z as a-z, and are
compared by 64-bit hashes.  A score adds up ``weight * saturation`` over the query's
terms, repeats included, all in whole numbers:

* weight: ``floor(1000 * ln((2 N + 2) / (2 df + 1)))`` for ``N`` documents with a term,
  ``df`` of them with this one
* saturation: ``10^9 tf div (1000 tf + 8 m)``, with ``m = 25 + 75 n N div L`` for a document
  of ``n`` terms where all have ``L``
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.corpus import written
from feedlens.llm.hashed import FOLDED_CODES, PIECE, pieces, word_bounds, word_codes

#: ASCII characters other than letters and digits end a term.
ENDS_TERM = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: Documents in a block.
BLOCK = 512
#: Documents that are brought together before they are dealt to blocks by their number of terms.
GATHERED = 8 * BLOCK
#: Signature bits for each term of the document with most terms, and bits set for a term.
BITS_PER_TERM, HASHES = 8, 3
#: Bits in all bitmaps of a block, unless a single document needs more.
BITMAP_BITS = 1 << 26
#: Queries answered in one pass over the index.
QUERIES = 256

#: A block: its documents with their terms in all (``lengths``) and distinct ones (``sizes``), its own
#: vocabulary with the documents that hold each term, both signatures (terms met at all, and more than once),
#: and per document the places in the vocabulary and the counts of its terms.
_INDEX = {
    "n_docs": "bigint", "n_terms": "bigint", "doc_ids": "array<bigint>", "lengths": "binary", "sizes": "binary",
    "vocabulary": "binary", "holders": "binary", "once": "binary", "twice": "binary", "places": "binary", "counts": "binary",
}


def _grouped(docs: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal (document, term) pairs; pairs come back sorted."""
    order = np.lexsort((terms, docs))
    docs, terms = docs[order], terms[order]
    first = np.ones(len(docs), dtype=bool)
    first[1:] = (docs[1:] != docs[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(first)
    return docs[at], terms[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def count_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, end row, and the (row within these, term, count) triples of a text column, piece by piece.

    A long text is hashed in parts that end between terms, so that memory depends on the
    number of its distinct terms only.
    """
    for row, end, data, offsets in pieces(texts):
        if end > row + 1 or len(data) <= 2 * PIECE:
            yield row, end, *_counted(data, offsets)
            continue
        found, at = [], 0
        while at < len(data):
            stop = _next_end(data, at + PIECE)
            found.append(_counted(data[at:stop], np.array([0, stop - at])))
            at = stop
        yield row, end, *_grouped(*map(np.concatenate, zip(*found)))


def _counted(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, firsts = word_bounds(data, offsets, ENDS_TERM)
    terms = word_codes(data, starts, ends, FOLDED_CODES)
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    return _grouped(docs, terms, np.ones(len(terms), dtype=np.int64))


def _next_end(data: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that cannot lie within a term."""
    for look in range(at, len(data), PIECE):
        ends = np.flatnonzero(ENDS_TERM[data[look:look + PIECE]])
        if len(ends):
            return look + int(ends[0])
    return len(data)


def slots(terms: np.ndarray, width: int) -> list[np.ndarray]:
    """The signature bits of terms; ``width`` is a power of two."""
    return [((terms >> np.uint64(21 * i)) & np.uint64(width - 1)).astype(np.int64) for i in range(HASHES)]


def _bitmaps(docs: np.ndarray, terms: np.ndarray, n_docs: int) -> bytes:
    """For each signature bit, a bitmap of the documents that have it."""
    most = int(np.bincount(docs, minlength=1).max())
    width = 1 << max((BITS_PER_TERM * most - 1).bit_length(), 3)
    table = np.zeros((width, n_docs), dtype=bool)
    for b in slots(terms, width):
        table[b, docs] = True
    return np.packbits(table, axis=1).tobytes()


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{max(len(data) // max(n, 1), 1)}")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index of a table with whole-number ids: one row per block of documents.

    Documents of a block have about the same number of distinct terms, which sets the
    width of its signatures; so a long document never fills its signature.  Null texts
    have no terms.  Documents without an id count in all statistics but are never found.
    Write the result as a table to search it more than once.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n_waiting = [], 0
        for batch in batches:
            for row, end, docs, terms, counts in count_terms(batch.column(1)):
                ids = batch.column(0).slice(row, end - row)
                waiting.append((ids, docs + n_waiting, terms, counts))
                n_waiting += end - row
                if n_waiting >= GATHERED or sum(len(w[2]) for w in waiting) >= 4 * PIECE:
                    yield from _blocks(waiting, n_waiting)
                    waiting, n_waiting = [], 0
        if waiting:
            yield from _blocks(waiting, n_waiting)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        build, ", ".join(f"{name} {kind}" for name, kind in _INDEX.items()))


def _blocks(waiting: list, n_docs: int) -> Iterator[pa.RecordBatch]:
    ids = pa.concat_arrays([w[0] for w in waiting])
    docs, terms, counts = (np.concatenate([w[i] for w in waiting]) for i in (1, 2, 3))
    sizes = np.bincount(docs, minlength=n_docs)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    by_size = np.argsort(sizes, kind="stable")
    at = 0
    while at < n_docs:
        # Few very large documents to a block, so that its bitmaps stay small.
        members = by_size[at:at + BLOCK]
        bits = np.arange(1, len(members) + 1) * BITS_PER_TERM * sizes[members]
        members = members[:max(np.count_nonzero(bits <= BITMAP_BITS), 1)]
        at += len(members)
        n = sizes[members]
        entries = np.repeat(bounds[members] - np.cumsum(n) + n, n) + np.arange(n.sum())
        own, tf, doc = terms[entries], counts[entries], np.repeat(np.arange(len(members)), n)
        vocabulary, places, holders = np.unique(own, return_inverse=True, return_counts=True)
        lengths = np.bincount(doc, weights=tf, minlength=len(members)).astype(np.int64)
        values = {
            "n_docs": int((n > 0).sum()), "n_terms": int(lengths.sum()), "doc_ids": ids.take(pa.array(members)).to_pylist(),
            "lengths": lengths.tobytes(), "sizes": n.astype(np.int64).tobytes(),
            "vocabulary": vocabulary.tobytes(), "holders": _packed(holders),
            "once": _bitmaps(doc, own, len(members)), "twice": _bitmaps(doc[tf > 1], own[tf > 1], len(members)),
            "places": _packed(places), "counts": _packed(tf),
        }
        types = {"n_docs": pa.int64(), "n_terms": pa.int64(), "doc_ids": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], types.get(k, pa.binary())) for k, v in values.items()], names=list(values))


def _document_frequencies(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """Documents that hold each of the sorted ``wanted`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for vocabulary, holders in zip(batch.column(0), batch.column(1)):
                terms = np.frombuffer(vocabulary.as_py(), dtype=np.uint64)
                at, hit = _find(terms, wanted)
                total[hit] += _unpacked(holders.as_py(), len(terms))[at[hit]]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "df"])

    counts = index.select("vocabulary", "holders").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))
    out = np.zeros(len(wanted), dtype=np.int64)
    for r in counts.collect():  # at most one row per wanted term
        out[r["term"]] = r["df"]
    return out


def _find(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term stands in a sorted vocabulary, and whether it does."""
    if not len(vocabulary):
        return np.zeros(len(terms), dtype=np.int64), np.zeros(len(terms), dtype=bool)
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return at, vocabulary[at] == terms


class _Best:
    """The best documents of each query so far, by score and then by smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, dtype=np.int64)] * n_queries
        self.ids = [np.zeros(0, dtype=np.int64)] * n_queries

    def needed(self, query: int) -> int:
        """The least score that can still enter."""
        return max(int(self.scores[query][-1]), 1) if len(self.scores[query]) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        order = np.lexsort((ids, -scores))[:self.k]
        order = order[scores[order] > 0]
        self.scores[query], self.ids[query] = scores[order], ids[order]


class _Block:
    """A block of the index, opened for one set of wanted terms."""

    def __init__(self, row: dict, wanted: np.ndarray, n_docs: int, n_terms: int):
        ids = row["doc_ids"]
        self.has_id = np.array([i is not None for i in ids])
        self.ids = np.array([i or 0 for i in ids], dtype=np.int64)
        self.sizes = np.frombuffer(row["sizes"], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        n = int(self.sizes.sum())
        self.places, self.counts = _unpacked(row["places"], n), _unpacked(row["counts"], n)
        vocabulary = np.frombuffer(row["vocabulary"], dtype=np.uint64)
        at, hit = _find(vocabulary, wanted)
        self.n_wanted = len(wanted)
        #: For each place in the vocabulary, the wanted term that stands there, or -1.
        self.meaning = np.full(len(vocabulary), -1)
        self.meaning[at[hit]] = np.flatnonzero(hit)
        self.m = 25 + (75 * np.frombuffer(row["lengths"], dtype=np.int64) * n_docs) // max(n_terms, 1)
        self.once, self.twice = self._present(row["once"], wanted), self._present(row["twice"], wanted)
        most = np.zeros(len(ids), dtype=np.int64)
        full = self.sizes > 0
        if full.any():
            most[full] = np.maximum.reduceat(self.counts, self.starts[full]).astype(np.int64)
        self.least = saturation(np.ones(len(ids), dtype=np.int64), self.m)
        self.extra = saturation(most, self.m) - self.least

    def _present(self, bitmaps: bytes, wanted: np.ndarray) -> np.ndarray:
        """Per wanted term and document: 1 if the signature may hold the term."""
        table = np.frombuffer(bitmaps, dtype=np.uint8).reshape(-1, (len(self.ids) + 7) // 8)
        first, *others = slots(wanted, len(table))
        rows = table[first]
        for b in others:
            rows &= table[b]
        return np.unpackbits(rows, axis=1, count=len(self.ids)).astype(np.float64)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """An upper bound of every document's score: terms met once count least, others as the commonest term."""
        return (weights @ self.once[terms]) * self.least + (weights @ self.twice[terms]) * np.maximum(self.extra, 0)

    def frequencies(self, docs: np.ndarray) -> np.ndarray:
        """Exact counts of the wanted terms (rows) in the given documents (columns)."""
        n = self.sizes[docs]
        entries = np.repeat(self.starts[docs] - np.cumsum(n) + n, n) + np.arange(n.sum())
        term = self.meaning[self.places[entries]]
        hit = term >= 0
        out = np.zeros((self.n_wanted, len(docs)), dtype=np.int64)
        out[term[hit], np.repeat(np.arange(len(docs)), n)[hit]] = self.counts[entries][hit]
        return out


def saturation(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return (10**9 * tf) // (1000 * tf + 8 * m)


def _search_block(block: _Block, queries: list[tuple[np.ndarray, np.ndarray]], best: _Best) -> int:
    """Bring the best documents of a block into ``best``; returns how many scores were computed."""
    bounds = [np.where(block.has_id, block.bounds(terms, weights.astype(np.float64)), 0) for terms, weights in queries]
    scored = 0
    # First the most promising documents of queries that have no full list yet, then all that can still enter.
    for promising in (True, False):
        chosen = {}
        for q, bound in enumerate(bounds):
            if promising and len(best.scores[q]) == best.k:
                continue
            docs = np.flatnonzero(bound >= best.needed(q))
            if promising and len(docs) > best.k:
                docs = docs[np.argpartition(-bound[docs], best.k)[:best.k]]
            if len(docs):
                chosen[q] = docs
                bound[docs] = 0
        if not chosen:
            continue
        union = np.unique(np.concatenate(list(chosen.values())))
        tf = block.frequencies(union)
        for q, docs in chosen.items():
            terms, weights = queries[q]
            found = saturation(tf[np.ix_(terms, np.searchsorted(union, docs))], block.m[docs])
            best.add(q, weights @ found, block.ids[docs])
            scored += len(docs)
    return scored


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text",
           queries_at_once: int = QUERIES) -> DataFrame:
    """The ``k`` best documents of every query with a score above 0: ``item_id, rank, doc_id, score``.

    Equal scores rank by smaller document id.  Each query row is answered by itself, so
    a repeated or null query id gets one ranking per row; queries without a known
    term get none.  Queries are answered in blocks of ``queries_at_once``, each in two
    passes over the index: one for the documents that hold each term, one for the
    bounds and scores.
    """
    spark = index.sparkSession
    n_docs, n_terms = (int(v or 0) for v in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    id_type = queries.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, rank int, doc_id bigint, score bigint"
    results = None
    for rows in batched(queries.select(id_col, text_col).toLocalIterator(), queries_at_once):
        found = _search_some(index, [r[1] for r in rows], n_docs, n_terms, k)
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"_query int, {id_col} {id_type}")
        ranked = found.join(F.broadcast(names), "_query").select(id_col, "rank", "doc_id", "score")
        # Written, so that the next block's plan does not hold this one's queries.
        ranked = written(ranked, "search")
        results = ranked if results is None else results.unionByName(ranked)
    return spark.createDataFrame([], schema) if results is None else results


def _search_some(index: DataFrame, texts: list, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``_query, rank, doc_id, score`` for some query texts, numbered from 0."""
    parts = [(docs + row, terms, counts) for row, _, docs, terms, counts in count_terms(pa.array(texts, pa.string()))]
    docs, terms, counts = map(np.concatenate, zip(*parts))
    wanted = np.unique(terms) if len(terms) else np.zeros(1, dtype=np.uint64)
    df = _document_frequencies(index, wanted)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    places = np.searchsorted(wanted, terms)
    # Terms that no document holds add nothing.
    known = df[places] > 0
    asked = [(places[own], (weights[places] * counts)[own]) for own in (known & (docs == q) for q in range(len(texts)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(asked), k)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                _search_block(_Block(row, wanted, n_docs, n_terms), asked, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(asked), dtype=np.int32), [len(s) for s in best.scores])),
             pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            names=["_query", "doc_id", "score"])

    found = index.drop("n_docs", "n_terms", "holders").mapInArrow(run, "_query int, doc_id bigint, score bigint")
    # Each task sends at most k documents a query.
    order = Window.partitionBy("_query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
