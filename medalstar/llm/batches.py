"""Helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from weakref import WeakValueDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task holds this much text at a time beside Spark's own batch; a longer single text is
# handled alone.
SLICE_BYTES = 8 << 20
# Bytes of one text whose words are held at a time.
WORD_BLOCK = 1 << 20
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``max_bytes`` in a binary column, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_blocks(text: bytes | None, word: re.Pattern[bytes]) -> Iterator[list[bytes]]:
    """The words of a text in order, a block of it at a time; no word is cut."""
    text, start = text or b"", 0
    while start < len(text):
        end = start + WORD_BLOCK
        cut = word.match(text, end) if end < len(text) else None
        end = cut.end() if cut else end
        yield word.findall(text, start, end)
        start = end


_memories: WeakValueDictionary[int, Remembered] = WeakValueDictionary()


class Remembered(dict):
    """A function's results by argument, forgotten altogether once there are too many."""

    def __init__(self, function: Callable, most: int = 400_000):
        super().__init__()
        self.function, self.most = function, most
        _memories[id(self)] = self

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


def forget_all() -> None:
    """Empty all memories of this Python worker.

    Spark uses a worker again for later jobs.  What an earlier one remembered would take
    memory from a job that has no use for it.
    """
    for memory in list(_memories.values()):
        memory.clear()


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Re-cut batches of rows sorted by integer ``keys`` so that no group of equal keys is split."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        same = np.ones(batch.num_rows, bool)
        for key in keys:
            values = batch[key].to_numpy()
            same &= values == values[-1]
        cut = batch.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held
