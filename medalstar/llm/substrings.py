"""Removing long passages that repeat, within a document or across documents.

The k-mers of a text, its windows of ``WINDOW`` words, are the edges of a De Bruijn graph.
An edge that occurs again marks repeated text.  The graph is cut up by anchors: of the
short phrases in a window the one with the smallest hash is its anchor, so equal windows
share an anchor, and neighbouring windows mostly do.  Neighbouring edges with one anchor
travel as one row, a path, with the coordinates (document, first word) where it stands.
Under each anchor, edges that also stand at an earlier coordinate are found and runs of
them are compacted into spans again; a join brings the spans of all anchors back to their
documents, where they are cut out of the text.

Phrases found in many documents would make hot anchors.  A sample names the most frequent
ones, and a window chooses among them only if it has no other phrase.  The choice of
anchors affects the balance of the work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from medalstar.llm.batches import Remembered, text_slices, whole_groups

WINDOW = 20
PHRASE = 6
# At most so many phrases are avoided as anchors; they come from this share of the texts.
FREQUENT, SAMPLE = 4096, 0.02
# Bytes kept of a window's hash; the anchor's 64 bits come on top.
HASH_BYTES = 6

_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)
_RARE = np.uint64(1 << 63)
_word_hash = Remembered(xxh3_64_intdigest)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbours, none if there are fewer."""
    if len(hashes) < width:
        return hashes[:0]
    total, done, power, size, part = None, 0, _BASE, 1, hashes
    while True:  # sums over runs of 1, 2, 4, ... neighbours, put together by the bits of width
        if width & size:
            total = part if total is None else total[: len(part) - done] * power + part[done:]
            done += size
        if done == width:
            return _mix(total)
        part = part[: len(part) - size] * power + part[size:]
        power, size = power * power, size * 2


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _hashed(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and how many each text has."""
    parts = []
    for text in texts:
        words = text.split() if text else []
        parts.append(np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words)))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array([len(p) for p in parts], np.int64)


def frequent_phrases(docs: DataFrame) -> np.ndarray:
    """Hashes of the phrases that stand in most of the sampled texts, ``FREQUENT`` at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            phrases = [np.unique(_rolling(_hashed([text.as_py()])[0], PHRASE)) for text in part["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(phrases).view(np.int64))], ["phrase"])

    sample = docs.select(F.col("text").cast("binary").alias("text")).sample(SAMPLE, seed=1)
    counts = sample.mapInArrow(run, "phrase long").groupBy("phrase").count().where("count > 2")
    top = counts.orderBy(F.desc("count"), "phrase").limit(FREQUENT).collect()
    return np.sort(np.array([row["phrase"] for row in top], np.int64).view(np.uint64))


def _spans(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of true flags, cut also where ``breaks`` is true."""
    before = np.r_[False, flags[:-1]] & ~breaks
    first = np.flatnonzero(flags & ~before)
    run = np.cumsum(flags & ~before)[flags]
    return first, np.bincount(run, minlength=len(first) + 1)[1:]


def _paths(docs: DataFrame, window: int) -> DataFrame:
    """Paths of edges ``(anchor, doc_id, version, start, known, edges)``.

    Edges that a task has already met at an earlier coordinate need no comparison: their
    paths carry no edges but only how many they are, as ``known``.
    """
    frequent = frequent_phrases(docs)
    names = ["anchor", "doc_id", "version", "start", "known", "edges"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            ids, version = part["doc_id"].to_numpy(), part["version"].to_numpy()
            order = np.lexsort((version, ids))
            new = np.r_[True, (np.diff(ids[order]) != 0) | (np.diff(version[order]) != 0)]
            order = order[new]  # repeated rows count once
            ids, version = ids[order], version[order]
            hashes, counts = _hashed([part["text"][i].as_py() for i in order.tolist()])
            edges = _rolling(hashes, window)
            if len(edges) == 0:
                continue
            phrases = _rolling(hashes, PHRASE)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, phrases), len(frequent) - 1)
                phrases = np.where(frequent[at] == phrases, phrases | _RARE, phrases >> np.uint64(1))
            anchors = _smallest(phrases, window - PHRASE + 1)
            doc = np.repeat(np.arange(len(ids)), counts)
            first = np.repeat(np.cumsum(counts) - counts, counts)
            whole = doc[: len(edges)] == doc[window - 1 :]
            index = np.flatnonzero(whole)
            edges, anchors, doc = edges[index], anchors[index], doc[index]
            start = index - first[index]
            again = pd.Series(edges).duplicated().to_numpy()
            other = np.r_[True, doc[1:] != doc[:-1]]
            for flags, breaks in ((again, other), (~again, other | np.r_[True, anchors[1:] != anchors[:-1]])):
                at, size = _spans(flags, breaks)
                if flags is again:
                    key, known = _mix(at.astype(np.uint64) ^ edges[at]), size
                    data, ends = b"", np.zeros(len(at) + 1, np.int32)
                else:
                    key, known = anchors[at], np.zeros(len(at), np.int64)
                    data = np.ascontiguousarray(edges[flags].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
                    ends = (np.r_[0, np.cumsum(size)] * HASH_BYTES).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                columns = [key.view(np.int64), ids[doc[at]], version[doc[at]], start[at].astype(np.int32), known.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), packed], names)

    return docs.select("doc_id", "version", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "anchor long, doc_id long, version int, start int, known int, edges binary"
    )


def _later_edges(paths: DataFrame) -> DataFrame:
    """Spans ``(doc_id, version, start, size)`` of edges that also stand at an earlier coordinate.

    Rows arrive sorted by anchor and coordinate; of an anchor that goes on in the next
    batch, only the different edges seen so far are held.
    """
    order = ["anchor", "doc_id", "version", "start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_anchor, held = None, np.empty(0, np.uint64)
        for batch in whole_groups(batches, order[:3]):
            anchor, ids, version, start, known = (batch[c].to_numpy() for c in (*order, "known"))
            packed = batch["edges"]
            ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
            size = np.diff(ends) // HASH_BYTES
            row = np.repeat(np.arange(len(size)), size)
            wide = np.zeros((len(row), 8), np.uint8)
            if len(row):
                wide[:, :HASH_BYTES] = np.frombuffer(packed.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(-1, HASH_BYTES)
            edges = wide.view("<u8").ravel() ^ _mix(anchor.view(np.uint64))[row]
            place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            same = (anchor[row][1:] == anchor[row][:-1]) & (ids[row][1:] == ids[row][:-1]) & (version[row][1:] == version[row][:-1])
            if (same & (place[1:] <= place[:-1])).any():  # only where whole rows repeat: their edges count once
                once = ~pd.DataFrame({"a": anchor[row], "i": ids[row], "v": version[row], "p": place}).duplicated().to_numpy()
                row, edges, place = row[once], edges[once], place[once]
            before = held if anchor[0] == held_anchor else held[:0]
            again = pd.Series(np.r_[before, edges]).duplicated().to_numpy()[len(before) :]
            last = edges[anchor[row] == anchor[-1]]
            held = np.unique(np.r_[before, last] if anchor[0] == anchor[-1] else last)
            held_anchor = anchor[-1]
            at, count = _spans(again, np.r_[True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)] if len(row) else again)
            where, told = row[at], known > 0
            columns = [
                np.r_[ids[where], ids[told]],
                np.r_[version[where], version[told]],
                np.r_[place[at], start[told]].astype(np.int32),
                np.r_[count, known[told]].astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "version", "start", "size"])

    return paths.repartition("anchor").sortWithinPartitions(*order).mapInArrow(run, "doc_id long, version int, start int, size int")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut out each word covered by a window of ``window`` words that also starts earlier.

    Earlier is a smaller ``doc_id``, or the same document and an earlier word.  Returns
    ``(doc_id, text, n_words, n_removed)`` for every row of ``docs (doc_id, text)``, with
    the words that stay joined by one space; all windows are judged on the texts as given.
    ``doc_id`` is a number; null comes before all others.  Rows that share a ``doc_id`` are
    ordered by a hash of their texts, and rows that are wholly equal count as one document,
    so they lose the same words.  A text without words, null included, becomes empty.
    """
    if window < PHRASE:
        raise ValueError(f"a window has at least {PHRASE} words")
    lowest = -(1 << 63)
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"), F.hash("text").alias("version"), "text")
    spans = _later_edges(_paths(named, window))
    cuts = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            out = []
            for text, spans in zip(part["text"], part["spans"]):
                words = (text.as_py() or b"").split()
                kept = words
                if spans.is_valid:
                    flat = spans.values
                    start, size = flat.field("start").to_numpy(), flat.field("size").to_numpy()
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + size + window - 1, -1)
                    kept = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
                out.append((b" ".join(kept), len(words), len(words) - len(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "text", "n_words", "n_removed"])

    joined = named.join(cuts, ["doc_id", "version"], "left").select("doc_id", F.col("text").cast("binary").alias("text"), "spans")
    cut = joined.mapInArrow(run, "doc_id long, text binary, n_words long, n_removed long")
    return cut.select(F.nullif("doc_id", F.lit(lowest)).alias("doc_id"), F.col("text").cast("string").alias("text"), "n_words", "n_removed")

