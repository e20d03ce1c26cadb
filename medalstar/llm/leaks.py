"""Finding benchmark passages in documents, verbatim or slightly edited.

Texts are compared by their letters and digits in lower case, with one space between
words.  By the q-gram lemma, a passage within ``e`` edits of an item of ``m`` characters
shares ``m - q + 1 - q * e`` or more q-grams with it, all in a narrow band of diagonals.
Shared q-grams are counted in overlapping bands, only bands with enough of them are
looked at again, and a banded alignment decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.llm.batches import text_slices
from medalstar.operators.star import small_side
from medalstar.session import checkpoint_root

Q = 8
EDIT_SHARE = 0.1
# Shorter items, in letters and digits, occur by chance and are not searched for.
SHORTEST = 8
# Shared q-grams held at a time.
MOST_HITS = 1 << 21
# Neighbouring bands aligned at once.
MOST_BANDS = 64
# Benchmark characters searched for in one pass over the documents, which bounds what is sent to tasks.
BLOCK_CHARS = 4_000_000

_words = re.compile(r"[^\W_]+").findall


def normalize(text: str) -> str:
    return " ".join(_words(text.lower()))


def edit_budget(length: int, share: float = EDIT_SHARE) -> int:
    """The edits allowed for an item of ``length`` characters."""
    return int(share * length)


def gram_size(length: int, share: float = EDIT_SHARE) -> int:
    """The size of the q-grams an item is searched by: ``Q``, or less where its edits could touch all of that size."""
    return max(1, min(Q, length // (edit_budget(length, share) + 1)))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


def grams(text: str, size: int) -> np.ndarray:
    """A number for the run of ``size`` characters, up to eight, at each place.

    Each character counts as one byte: itself in Latin-1, a hash of it beyond.  Two signs of
    other scripts may share a byte, but runs of them hardly do, and an alignment has the last word.
    """
    try:
        data = text.encode("latin-1")
    except UnicodeEncodeError:
        chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        data = np.where(chars < 256, chars, (chars * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()
    runs = np.ndarray((max(0, len(data) - size + 1),), "<u8", data + bytes(8), 0, (1,)).astype(np.uint64)
    return runs if size == 8 else runs & np.uint64((1 << 8 * size) - 1)


def align(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int] | None:
    """The fewest edits that turn ``item`` into a piece of ``text``, and where that ends; None above ``budget``.

    Only diagonals on which the whole item fits in ``text``, give or take ``budget``, are filled in.
    """
    padded = np.r_[np.zeros(budget, text.dtype), text, np.zeros(budget, text.dtype)]
    width = len(padded) - len(item) + 1
    if width < 1:
        return None
    steps = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i, char in enumerate(item):
        moved = costs + (padded[i : i + width] != char)
        moved[:-1] = np.minimum(moved[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(moved - steps) + steps
        if costs.min() > budget:
            return None
    best = int(costs.argmin())
    return int(costs[best]), max(0, min(best + len(item) - budget, len(text)))


class QGramIndex:
    """The q-grams of some items, all searched by the same size, for finding the items in texts."""

    def __init__(self, items: list[tuple[object, str]], size: int, share: float = EDIT_SHARE):
        self.gram, self.items = size, [(key, code_points(text)) for key, text in items]
        sizes = np.array([len(chars) for _, chars in self.items], np.int64)
        self.budgets = np.array([edit_budget(n, share) for n in sizes.tolist()], np.int64)
        self.least = sizes - size + 1 - size * self.budgets
        self.band = 1 << max(6, int(self.budgets.max(initial=0)).bit_length())
        found = [grams(text, size) for _, text in items]
        codes = np.concatenate(found)
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.item = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in found])[order]
        self.maybe = np.zeros(1 << 21, bool)
        self.maybe[self.slot(self.codes)] = True

    @staticmethod
    def slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)

    def candidates(self, texts: list[str]) -> np.ndarray:
        """Rows (text, item, first diagonal) of the bands that share enough q-grams.

        Shared q-grams are counted ``MOST_HITS`` at a time, so texts that repeat an item's q-grams
        over and over take time but no memory.
        """
        sizes = np.array([len(text) + 1 for text in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        codes = grams("\n".join(texts), self.gram)
        at = np.flatnonzero(self.maybe[self.slot(codes)])
        low, high = np.searchsorted(self.codes, codes[at]), np.searchsorted(self.codes, codes[at], side="right")
        span = (int(sizes.max()) // self.band) + 4096
        upto = np.cumsum(high - low)
        cuts = np.searchsorted(upto, np.arange(MOST_HITS, upto[-1] if len(upto) else 0, MOST_HITS), side="right")
        keys, shared = np.empty(0, np.int64), np.empty(0, np.int64)
        for part in np.split(np.arange(len(at)), np.unique(cuts)):
            first, count = low[part], (high - low)[part]
            hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            place = np.repeat(at[part], count)
            text, item = np.searchsorted(starts, place, side="right") - 1, self.item[hit]
            diagonal = place - starts[text] - self.place[hit]
            band = diagonal // self.band
            both = diagonal % self.band <= self.budgets[item]  # stands in the end of the band before, too
            text, item, band = (np.r_[x, x[both] - d] for x, d in ((text, 0), (item, 0), (band, 1)))
            new, counts = np.unique((text * len(self.items) + item) * span + band + 2048, return_counts=True)
            keys, where = np.unique(np.r_[keys, new], return_inverse=True)
            shared = np.bincount(where, np.r_[shared, counts], len(keys)).astype(np.int64)
        keys = keys[shared >= self.least[keys // span % len(self.items)]]
        return np.stack([keys // span // len(self.items), keys // span % len(self.items), (keys % span - 2048) * self.band], axis=1)

    def search(self, texts: list[str]) -> Iterator[tuple[int, object, int, str]]:
        """Yield (text number, item key, edits, passage) for every item found in a text."""
        found = set()
        rows = self.candidates(texts)
        if not len(rows):
            return
        text, item, diagonal = rows.T
        # Bands next to each other are one region, up to a size.
        apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(diagonal) != self.band)
        first = np.flatnonzero(np.r_[True, apart])
        first = np.concatenate([np.arange(a, b, MOST_BANDS) for a, b in zip(first, np.r_[first[1:], len(rows)])])
        last = np.r_[first[1:], len(rows)] - 1
        for text, item, low, high in zip(text[first].tolist(), item[first].tolist(), diagonal[first].tolist(), diagonal[last].tolist()):
            if (text, item) in found:
                continue
            (key, chars), budget = self.items[item], int(self.budgets[item])
            region = texts[text][max(0, low - budget) : high + self.band + 2 * budget + len(chars) + 1]
            match = align(chars, code_points(region), budget)
            if match:
                found.add((text, item))
                yield text, key, match[0], region[max(0, match[1] - len(chars)) : match[1]]


@lru_cache(maxsize=2)
def indexes(items: tuple[tuple[object, str], ...], share: float) -> list[QGramIndex]:
    """An index for each q-gram size that the items need; a worker keeps those of the last blocks for its next task."""
    by_size: dict[int, list[tuple[object, str]]] = {}
    for key, text in items:
        if len(text) >= SHORTEST:
            by_size.setdefault(gram_size(len(text), share), []).append((key, text))
    return [QGramIndex(found, size, share) for size, found in by_size.items()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """``(doc_id, item_id, edits, passage)`` for every item of ``benchmark (item_id, text)`` in a document.

    Items are searched for in blocks of bounded size, each with a pass over ``docs (doc_id,
    text)``; one block is held at a time.  Null and empty texts match nothing, nor do items of fewer than eight letters
    and digits.  Repeated rows give repeated results.
    """
    kinds = {name: frame.schema[name].dataType.simpleString() for name, frame in (("doc_id", docs), ("item_id", benchmark))}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, edits int, passage string"
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def leaks_of(items: tuple[tuple[object, str], ...]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text", max_bytes=1 << 20):
                normal = [normalize((t.as_py() or b"").decode("utf-8", "replace")) for t in part["text"]]
                rows = [row for index in indexes(items, share) for row in index.search(normal)]
                if rows:
                    text, item, edits, passage = zip(*rows)
                    columns = [part["doc_id"].take(pa.array(text)), pa.array(item), pa.array(edits, pa.int32()), pa.array(passage)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "passage"])

        return texts.mapInArrow(run, schema)

    checkpoint_root(docs.sparkSession)
    found, block, chars = [], [], 0
    for item_id, text in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        if chars > BLOCK_CHARS:
            found.append(leaks_of(tuple(block)).checkpoint())
            block, chars = [], 0
        block.append((item_id, normalize(text)))
        chars += len(text)
    return reduce(DataFrame.unionAll, [*found, leaks_of(tuple(block))])


def drop_leaking(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns."""
    leaking = benchmark_leaks(docs, benchmark, share).select(F.col("doc_id").alias("_id")).distinct().checkpoint()
    return docs.join(small_side(leaking), docs["doc_id"].eqNullSafe(leaking["_id"]), "left_anti")
