"""Packing tokenized documents into training windows of several lengths.

A document goes to the shortest window length that holds it; what is longer than the
longest window is cut first.  Windows are filled from the longest length down: each takes
a document of its own length, then the longest documents of the shorter lengths that still
fit, and closes its last gap with a cut piece.  So every window is full, and every
window's length is a power of two.  Packing needs no shuffle: each task packs the rows it
reads and cuts its last few tokens into ever shorter full windows.
"""

from __future__ import annotations

import json
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medalstar.llm.batches import Remembered, text_slices
from medalstar.llm.vocabulary import byte_letters

WINDOWS = (512, 1024, 2048, 4096)
# Tokens of one training step: a step takes windows of one length, so all steps cost alike.
STEP_TOKENS = 16 * 4096
END_ID = 2

Piece = tuple[int, int, int]  # length, document, start


def fill_windows(shelf: list[Piece], windows: tuple[int, ...] = WINDOWS, last: bool = False) -> Iterator[tuple[int, list[Piece]]]:
    """Take pieces from ``shelf`` and yield full windows as (length, pieces in order).

    Pieces that fill no window stay on the shelf, unless this is the ``last`` call: then
    they are cut into windows of falling powers of two.
    """
    top = max(windows)
    for length, doc, start in [p for p in shelf if p[0] > top]:
        whole = length // top * top
        for at in range(0, whole, top):
            yield top, [(top, doc, start + at)]
        shelf.append((length - whole, doc, start + whole))
    shelf[:] = sorted(p for p in shelf if 0 < p[0] <= top)
    left = sum(p[0] for p in shelf)
    sizes = sorted(windows, reverse=True)
    shorter = {size: below for size, below in zip(sizes, [*sizes[1:], 0])}
    if last:
        small = [1 << k for k in range(min(windows).bit_length() - 2, -1, -1)]
        sizes, shorter = sizes + small, shorter | {size: 0 for size in small}
    for size in sizes:
        while left >= size and shelf[-1][0] > shorter[size]:
            room, pieces = size, []
            while room:
                at = bisect_right(shelf, room, key=lambda p: p[0]) - 1
                length, doc, start = shelf.pop(at) if at >= 0 else shelf.pop(0)
                used = min(length, room)
                pieces.append((used, doc, start))
                if used < length:
                    insort(shelf, (length - used, doc, start + used))
                room -= used
            left -= size
            yield size, pieces


def latin_splitter(definition: str) -> Callable[[str], list[str]] | None:
    """How a tokenizer splits a word of Latin letters and signs before it merges characters.

    None if its definition has steps other than lower-casing, a split by pattern and the
    byte alphabet.
    """
    steps = json.loads(definition)
    normal = (steps["normalizer"] or {}).get("normalizers", [])
    split = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
    plain = all(step["type"] in ("NFC", "Lowercase") or step.get("pattern") == {"Regex": "\\s+"} for step in normal)
    if not plain or [step["type"] for step in split] != ["Split", "ByteLevel"]:
        return None
    if not split[0]["invert"] or split[1]["add_prefix_space"] or split[1]["use_regex"]:
        return None
    find, letters, lower = regex.compile(split[0]["pattern"]["Regex"]).findall, byte_letters(), {"type": "Lowercase"} in normal

    def parts(word: str) -> list[str]:
        found = find(word.lower() if lower else word)
        return found if word.isascii() else ["".join([letters[b] for b in part.encode()]) for part in found]

    return parts


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> Callable[[bytes], bytes]:
    """A function from a word to its ids, as little-endian 32-bit numbers.

    Web text keeps bringing new words, but most are made of known parts, so the ids of both
    words and parts are remembered.
    """
    tokenizer = Tokenizer.from_str(definition)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    split, model = latin_splitter(definition), tokenizer.model

    def joined(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    part_ids = Remembered(lambda part: joined([token.id for token in model.tokenize(part)]), most=1_000_000)

    def encode(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        latin = text.isprintable() and (text.isascii() or max(text) < "\u0250")
        if split is None or not latin or any(content in text for content in special):
            return joined(tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([part_ids[part] for part in split(text)])

    return Remembered(encode, most=600_000).__getitem__


def pack_documents(docs: DataFrame, tokenizer_file: str, windows: tuple[int, ...] = WINDOWS, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs (doc_id, text)``; one row per piece of a document.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    The tokenizer must not join words across ASCII white space.  ``start`` counts the
    document's ids before the piece, ``offset`` the ids before it in its sequence, and
    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers.  ``window`` is the
    sequence's length and ``step`` the training step it belongs to.  Repeated rows and
    null ids are packed like all others.  Columns besides the two are ignored.
    """
    if any(w < 2 or w & (w - 1) for w in windows):
        raise ValueError("window lengths must be powers of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, step long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(definition), end_id.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 36
        shelf: list[Piece] = []
        held: dict[int, tuple[object, bytes]] = {}
        count, windows_of = 0, dict.fromkeys(windows, 0)
        steps: dict[int, int] = {}

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal count
            out: list[tuple] = []
            for size, pieces in fill_windows(shelf, windows, last):
                nth = windows_of.get(size, 0)
                windows_of[size] = nth + 1
                if nth % max(1, STEP_TOKENS // size) == 0:
                    steps[size] = first + count
                offset = 0
                for length, doc, start in pieces:
                    doc_id, ids = held[doc]
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    out.append((doc_id, start, length, crc, len(ids) // 4, first + count, offset, size, steps[size]))
                    offset += length
                count += 1
            for doc in held.keys() - {p[1] for p in shelf}:
                del held[doc]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        names, types, seen = [f.split()[0] for f in schema.split(", ")], None, 0
        for part in text_slices(batches, "text"):
            types = types or [part["doc_id"].type, *[pa.int64()] * 6, pa.int32(), pa.int64()]
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                held[seen] = (doc_id, b"".join(map(encode, (text.as_py() or b"").split())) + end)
                shelf.append((len(held[seen][1]) // 4, seen, 0))
                seen += 1
            yield from rows(last=False)
        if seen:
            yield from rows(last=True)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
