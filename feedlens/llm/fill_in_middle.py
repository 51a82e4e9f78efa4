"""Fill-in-the-middle examples, cut from texts that are kept as seekable compressed frames.

A text is stored as zstandard frames that can each be read alone, with the units
(words with the blanks before them) and characters up to the end of each.  To
cut a text, only the frames that hold a cut are opened; all others go into the
example as they are, since frames written one after the other are again a valid
zstandard stream.  Digests read such a stream piece by piece.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.hashed import IS_SEPARATOR

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Bytes of text in a frame.
FRAME_BYTES = 1 << 18
#: Bytes read at once from a stream of frames.
READ_BYTES = 1 << 20

_FRAMES = "frames array<struct<data: binary, units: bigint, chars: bigint>>"
_FRAMES_ARROW = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())]))


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Offsets within ``data`` at which a word is followed by a blank."""
    gap = IS_SEPARATOR[data]
    return np.flatnonzero(~gap[:-1] & gap[1:]) + 1


def count_chars(data: np.ndarray) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def to_frames(text: bytes, compress, frame_bytes: int = FRAME_BYTES) -> list[dict]:
    """The frames of a text, each with the units and characters that end in it or before.

    Frames end between characters, if need be within a unit, so that a single huge
    word is spread over frames too.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    frames, at, units, chars = [], 0, 0, 0
    while at < len(data):
        end = min(at + frame_bytes, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        # One byte more, to see whether the frame's last word ends with it.
        units += len(unit_ends(data[at:end + 1])) + (end == len(data))
        chars += count_chars(data[at:end])
        frames.append({"data": compress(text[at:end]), "units": units, "chars": chars})
        at = end
    return frames


def framed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Every text as compressed frames: ``doc_id, has_marker, frames``, one row per input row.

    ``has_marker`` tells whether the text contains a marker of the examples itself.
    A null text is stored like an empty one, without frames; other columns are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            marked, frames = [], []
            for value in batch.column(1).cast(pa.large_binary()):
                text = value.as_py() or b""
                marked.append(any(m in text for m in (PREFIX, SUFFIX, MIDDLE)))
                frames.append(to_frames(text, compress, frame_bytes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marked, pa.bool_()), pa.array(frames, _FRAMES_ARROW)],
                names=["doc_id", "has_marker", "frames"])

    return docs.select(id_col, text_col).mapInArrow(store, f"doc_id {id_type}, has_marker boolean, {_FRAMES}")


def draws(seed: int, doc_id) -> list[int]:
    """Four numbers below 2^32, fixed by the seed and the document's id (null: none)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def cut(frames: list[dict], cuts: list[int], compress, decompress) -> tuple[list[list[bytes]], list[int]]:
    """Cut a stored text after the given ascending numbers of units.

    Returns the frames of each part and the characters before each cut.  Only
    frames that hold a cut are decompressed.
    """
    ends = [f["units"] for f in frames]
    parts: list[list[bytes]] = [[]]
    chars = []
    at, rest, offset = 0, None, 0  # next frame; its bytes and how many of them are used, once it is open
    for n in cuts:
        if n:
            home = int(np.searchsorted(ends, n))
            if home > at:
                parts[-1] += ([compress(rest[offset:])] if rest is not None else [frames[at]["data"]])
                parts[-1] += [f["data"] for f in frames[at + 1:home]]
                at, rest, offset = home, None, 0
            if rest is None:
                rest = decompress(frames[at]["data"])
            data = np.frombuffer(rest, dtype=np.uint8)
            inner = unit_ends(data)
            k = n - (ends[home - 1] if home else 0) - 1
            # Beyond the ends seen inside, only the frame's own end can end a unit.
            end = int(inner[k]) if k < len(inner) else len(data)
            if end > offset:
                parts[-1].append(compress(rest[offset:end]))
            offset = end
            chars.append((frames[home - 1]["chars"] if home else 0) + count_chars(data[:end]))
        else:
            chars.append(0)
        parts.append([])
    if rest is not None and offset < len(rest):
        parts[-1].append(compress(rest[offset:]))
    parts[-1] += [f["data"] for f in frames[at + (rest is not None):]]
    return parts, chars


def fill_in_middle(stored: DataFrame, seed: int = 42, fim_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Fill-in-the-middle examples of stored texts, in two orders of their parts.

    ``doc_id, n_units, form, prefix_chars, middle_chars, example``, one row per input
    row.  ``fim_percent`` of the texts are cut at two random unit ends; of these
    ``suffix_first_percent`` start with the suffix (``spm``), the rest with the prefix
    (``psm``).  Empty texts and texts that contain a marker stay ``plain``, with null
    lengths.  All draws depend on the seed and the id alone, so repeated ids draw
    alike.  ``example`` is a zstandard stream of one or more frames (none: empty).
    """
    id_type = stored.schema["doc_id"].dataType.simpleString()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=1).compress
        decompress = zstandard.ZstdDecompressor().decompress
        prefix_mark, suffix_mark, middle_mark = map(compress, (PREFIX, SUFFIX, MIDDLE))
        for batch in batches:
            rows = []
            for doc_id, marked, frames in zip(*(c.to_pylist() for c in batch.columns)):
                n = frames[-1]["units"] if frames else 0
                h1, h2, h3, h4 = draws(seed, doc_id)
                if not n or marked or h3 % 100 >= fim_percent:
                    rows.append((n, PLAIN, None, None, b"".join(f["data"] for f in frames)))
                    continue
                cuts = sorted((h1 % (n + 1), h2 % (n + 1)))
                (prefix, middle, suffix), (start, end) = cut(frames, cuts, compress, decompress)
                head, tail = [prefix_mark, *prefix], [suffix_mark, *suffix]
                form = SUFFIX_FIRST if h4 % 100 < suffix_first_percent else PREFIX_FIRST
                order = tail + head if form == SUFFIX_FIRST else head + tail
                rows.append((n, form, start, end - start, b"".join([*order, middle_mark, *middle])))
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "example"])

    return stored.select("doc_id", "has_marker", "frames").mapInArrow(
        make, f"doc_id {id_type}, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, example binary")


def read_frames(stream: bytes) -> Iterator[bytes]:
    """The text of a stream of frames, in pieces."""
    import zstandard

    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(stream), read_across_frames=True)
    while piece := reader.read(READ_BYTES):
        yield piece


def restored(example: bytes, form: str) -> list[bytes]:
    """The parts of the original text of an uncompressed example, in their order."""
    if form == PLAIN:
        return [example]
    # Neither text nor markers can form another marker where they meet.
    rest, middle = example.split(MIDDLE)
    if form == SUFFIX_FIRST:
        suffix, prefix = rest[len(SUFFIX):].split(PREFIX)
    else:
        prefix, suffix = rest[len(PREFIX):].split(SUFFIX)
    return [prefix, middle, suffix]


def with_digests(examples: DataFrame) -> DataFrame:
    """Replace ``example`` by ``output_sha256`` and by ``restored_sha256`` of the text rebuilt from it."""
    kept = [f for f in examples.schema if f.name != "example"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, originals = [], []
            for form, stream in zip(batch.column("form").to_pylist(), batch.column("example").to_pylist()):
                output, pieces = hashlib.sha256(), []
                for piece in read_frames(stream):
                    output.update(piece)
                    if form != PLAIN:
                        pieces.append(piece)
                outputs.append(output.hexdigest())
                if form != PLAIN:
                    original = hashlib.sha256()
                    for part in restored(b"".join(pieces), form):
                        original.update(part)
                    originals.append(original.hexdigest())
                else:
                    originals.append(outputs[-1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(outputs, pa.string()), pa.array(originals, pa.string())],
                names=[*(f.name for f in kept), "output_sha256", "restored_sha256"])

    return examples.mapInArrow(digest, f"{schema}, output_sha256 string, restored_sha256 string")
