"""Find benchmark items in documents, also with small edits.

Pigeonhole: an item that occurs with at most k edits, cut into k + 1 pieces, has at
least one piece that occurs unchanged.  One automaton finds the pieces of all items
in a single walk over each text; around every piece found, Myers' bit-parallel
distance decides whether the whole item is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed, in hundredths of an item's characters.
EDITS = 5
#: Shorter items allow no edit and count only as whole words.
WHOLE_WORDS = 20
#: Characters of items that one automaton holds; more items are looked for in further walks.
BLOCK = 2_000_000


def folded(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


class Item:
    """A benchmark item with its pieces and the bit masks of its characters."""

    def __init__(self, item_id: int, text: str, edits: int):
        self.id, self.text = item_id, text
        self.whole_words = len(text) < WHOLE_WORDS
        self.budget = 0 if self.whole_words else len(text) * edits // 100
        cuts = [len(text) * i // (self.budget + 1) for i in range(self.budget + 2)]
        self.pieces = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.masks: dict[str, int] = {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def distance(self, text: str) -> int:
        """The fewest edits between the item and any part of ``text``."""
        full = (1 << len(self.text)) - 1
        last = len(self.text) - 1
        plus, minus, score, best = full, 0, len(self.text), len(self.text)
        for c in text:
            eq = self.masks.get(c, 0)
            across = (((eq & plus) + plus) ^ plus) | eq
            down = eq | minus
            up_h = minus | (~(across | plus) & full)
            down_h = plus & across
            score += (up_h >> last & 1) - (down_h >> last & 1)
            up_h <<= 1
            plus = (down_h << 1 | ~(down | up_h)) & full
            minus = up_h & down & full
            best = min(best, score)
        return best


    def stands_alone(self, text: str, start: int) -> bool:
        """Whether no word goes on before or behind the item at ``start``."""
        end = start + len(self.text)
        return not (text[max(start - 1, 0):start].isalnum() or text[end:end + 1].isalnum())


def _automaton(items: list[tuple[int, str]], edits: int):
    import ahocorasick

    owners: dict[str, list[tuple[Item, int]]] = {}
    for item_id, text in items:
        item = Item(item_id, text, edits)
        for at, piece in item.pieces:
            owners.setdefault(piece, []).append((item, at))
    automaton = ahocorasick.Automaton()
    for piece, owner in owners.items():
        automaton.add_word(piece, (len(piece), owner))
    automaton.make_automaton()
    return automaton


def leaks_in(text: str, automaton) -> dict[int, int]:
    """The items in a text and the fewest edits found for each."""
    text = folded(text)
    found: dict[int, int] = {}
    tried = set()
    for end, (length, owners) in automaton.iter(text):
        for item, at in owners:
            start = end + 1 - length - at
            if found.get(item.id) == 0 or (id(item), start) in tried:
                continue
            if item.whole_words:
                if item.stands_alone(text, start):
                    found[item.id] = 0
                continue
            tried.add((id(item), start))
            if start >= 0 and text.startswith(item.text, start):
                found[item.id] = 0
                continue
            edits = item.distance(text[max(0, start - item.budget):start + len(item.text) + item.budget])
            if edits <= item.budget:
                found[item.id] = min(edits, found.get(item.id, edits))
    return found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size; the driver holds one block at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        text = folded(text)
        if not text:
            continue
        if size + len(text) > BLOCK and block:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edits: int = EDITS, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, edits``: every benchmark item found in a document.

    Texts are compared in lower case with single spaces; an item may differ by
    ``edits`` hundredths of its characters.  Items under 20 characters have to
    stand in a document exactly and as whole words, so very common short items are found
    in many.  Null and empty texts leak nothing; null and empty items are never found.
    Repeated rows and rows without an id are searched like others.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    out = None
    for items in _blocks(benchmark, item_col, item_text_col):
        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(items, edits) if items else None
            for batch in batches if automaton else ():
                rows, ids, least = [], [], []
                for row, text in enumerate(batch.column(1)):
                    for item_id, n in leaks_in(text.as_py() or "", automaton).items():
                        rows.append(row), ids.append(item_id), least.append(n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, ITEM_TYPES[item_type]),
                     pa.array(least, pa.int32())], names=["doc_id", "item_id", "edits"])

        found = docs.select(id_col, text_col).mapInArrow(search, f"doc_id {id_type}, item_id {item_type}, edits int")
        out = found if out is None else out.unionAll(found)
    return out


ITEM_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def without_leaks(docs: DataFrame, benchmark: DataFrame, edits: int = EDITS, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    at = docs.columns.index(text_col)
    for items in _blocks(benchmark, item_col, item_text_col):
        def clean(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(items, edits) if items else None
            for batch in batches:
                if automaton:
                    batch = batch.filter(pa.array([not leaks_in(t.as_py() or "", automaton) for t in batch.column(at)], pa.bool_()))
                yield batch

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
