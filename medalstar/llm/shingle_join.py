"""Linking documents whose sets of word shingles are alike, without comparing all pairs.

Texts with equal sets are folded into one node first.  Each set is then cut into parts by
its shingles' hashes, more parts than two similar sets can differ in, so similar sets have a
part in common.  Documents that share parts are gathered around a leader, the smallest one
they share most parts with, and a first round compares each with its leader.

What is left are documents that share a part but no component yet.  For these the groups
serve as a token-group matrix: a group's row is the union of its members' shingles.  How much
of a document's set lies in the union bounds its similarity to every member, so only groups
that the bound lets through are opened and compared member by member.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh3_64_intdigest

from medalstar.llm.batches import LOWER, Remembered, text_slices, word_blocks
from medalstar.llm.components import linked_components
from medalstar.operators.star import small_side
from medalstar.session import checkpoint_root

SHINGLE_WORDS = 3
PERCENT = 90
# Parts that two similar sets surely share; more than one lets most sets leave out empty parts.
SHARED_PARTS = 2
# Shingles held of one group at a time, and documents compared with one leader in one task.
GROUP_SHINGLES = 1_000_000
GROUP_DOCS = 2_000
# Ids are sent to all tasks up to this many (some tens of megabytes); beyond it both sides are shuffled.
SMALL_IDS = 1_000_000
_WORD = re.compile(rb"[^ \t-\r]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * _ODD
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, size: int, hashes: Remembered) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as ascending 64-bit hashes.

    A text with fewer than ``size`` words is one shingle, one without words has none.
    """
    blocks = [np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)) for words in word_blocks((text or b"").translate(LOWER), _WORD)]
    words = np.concatenate(blocks) if blocks else np.empty(0, np.uint64)
    size = min(size, len(words))
    if size == 0:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        total = _mixed(total + words[place : len(words) - size + 1 + place])
    return np.unique(total)


@cache
def size_classes(percent: int) -> np.ndarray:
    """The smallest set size of each class; sets of similar size lie in one class or in neighbours."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(max(lows[-1] + 1, math.ceil(lows[-1] * max(1.4, 101 / percent))))
    return np.array(lows)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's parts; two different sets that are ``percent`` % alike have one in common.

    Sets of sizes a <= b that are alike differ in at most ``a * (100 - percent) / percent``
    shingles.  A class has ``SHARED_PARTS`` more parts than its largest set allows
    differences, so that many are equal.  Empty parts say little and are left out unless a
    set has so many that all the equal ones could be empty.
    """
    n, lows, keys = len(shingles), size_classes(percent), []
    own = int(np.searchsorted(lows, n, side="right")) - 1
    for number in (own, own - 1):
        largest = int(lows[number + 1]) - 1 if number >= 0 else 0
        differences = largest * (100 - percent) // percent
        if differences == 0 or n * percent > largest * 100:
            continue
        parts = differences + SHARED_PARTS
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        keys.append(_mixed(np.add.reduceat(shingles, first) + np.uint64(number)))
        if parts - len(first) >= SHARED_PARTS:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
            keys.append(_mixed(_mixed(empty + np.uint64(1)) + np.uint64(number)))
    return np.concatenate(keys) if keys else shingles[:0]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _with_sets(docs: DataFrame, size: int, percent: int | None) -> DataFrame:
    """``(doc_id, n_shingles, digest)`` of ``docs (doc_id, text)`` with the set's part keys, or without ``percent`` the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Remembered(xxh3_64_intdigest)
        for part in text_slices(batches, "text", 2 << 20):
            sets = [shingle_set(text.as_py(), size, hashes) for text in part["text"]]
            digests = [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            counts = pa.array([len(s) for s in sets], pa.int64())
            shown = [part_keys(s, percent) for s in sets] if percent else sets
            ends = pa.array(np.cumsum([0, *map(len, shown)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, _signed(np.concatenate(shown)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], counts, pa.array(digests, pa.binary()), lists], ["doc_id", "n_shingles", "digest", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_shingles long, digest binary, hashes array<long>")


class _Group:
    """The opened row of a token-group matrix: the members' shingles in order, with their owners."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]]):
        self.nodes, self.labels = (np.array([m[k] for m in members]) for k in (0, 1))
        self.sizes = np.array([len(m[2]) for m in members])
        shingles = np.concatenate([m[2] for m in members])
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], np.repeat(np.arange(len(members)), self.sizes)[order]

    def links(self, label: int, asked: np.ndarray, percent: int) -> np.ndarray:
        """A similar member from each component other than ``label`` that has one."""
        first, end = (np.searchsorted(self.shingles, asked, side=side) for side in ("left", "right"))
        held = end > first
        if 100 * np.count_nonzero(held) < percent * len(asked):
            return self.nodes[:0]
        first, count = first[held], (end - first)[held]
        hits = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        common = np.bincount(self.owners[hits], minlength=len(self.nodes))
        alike = (100 * common >= percent * (len(asked) + self.sizes - common)) & (self.labels != label)
        return self.nodes[alike][np.unique(self.labels[alike], return_index=True)[1]]


def _compare(members: DataFrame, queries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar documents of the same group and different components.

    Both sides are ``(home, part, node, label)``.  A task holds the members of one group part
    and reads its queries one by one.
    """
    rows = members.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    rows = rows.join(sets, "node").select("home", "part", "asks", "node", "label", "hashes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, members, group = None, [], None
        for batch in batches:
            a, b = [], []
            columns = [batch[c].to_pylist() for c in ("home", "part", "asks", "node", "label")]
            for home, part, asks, node, label, hashes in zip(*columns, batch["hashes"]):
                if (home, part) != at:
                    at, members, group = (home, part), [], None
                found = hashes.values.to_numpy().view(np.uint64)
                if not asks:
                    members.append((node, label, found))
                elif members:
                    group = group or _Group(members)
                    near = group.links(label, found, percent)
                    a += [node] * len(near)
                    b += near.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.repartition("home", "part").sortWithinPartitions("home", "part", "asks").mapInArrow(run, "a long, b long")


def _links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all similar ``nodes (node, hashes)``, whose hashes are part keys."""
    keys = nodes.select("node", F.explode("hashes").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    held = keys.join(small_side(shared.select("key", "leader").checkpoint(), SMALL_IDS), "key").checkpoint()
    involved = held.select("node").distinct().checkpoint()
    texts = docs.join(small_side(involved, SMALL_IDS), F.col("doc_id").cast("long") == F.col("node"), "left_semi")
    sets = _with_sets(texts, size, None).where("n_shingles > 0")
    sets = sets.groupBy(F.col("doc_id").alias("node"), "digest").agg(F.first("hashes").alias("hashes")).drop("digest").checkpoint()

    # First round: each document with the leader that it shares most parts with.
    ties = held.groupBy("node", "leader").agg(F.struct(F.count("*").alias("n"), (-F.col("leader")).alias("first")).alias("rank"))
    homes = ties.where("node <> leader").groupBy("node").agg(F.max_by("leader", "rank").alias("home"))
    homes = involved.join(homes, "node", "left").select("node", F.coalesce("home", "node").alias("home")).checkpoint()
    sizes = homes.groupBy("home").agg(F.ceil(F.count("*") / GROUP_DOCS).alias("parts"))
    many = small_side(sizes.where("parts > 1").checkpoint())
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))).alias("part")
    queries = homes.where("node <> home").join(many, "home", "left").select("home", part, "node", F.col("node").alias("label"))
    leaders = sizes.select("home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("home").alias("node"), F.col("home").alias("label"))
    links = _compare(leaders, queries, sets, percent).checkpoint()

    # Second round: documents that share a part with another component.
    roots = linked_components(links).withColumnRenamed("root", "label")
    labels = homes.join(roots, "node", "left").select("node", "home", F.coalesce("label", "node").alias("label"))
    weights = labels.join(sets.select("node", F.size("hashes").alias("n")), "node").groupBy("home").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    labels = labels.join(small_side(weights.where("parts > 1").checkpoint()), "home", "left").select("node", "home", part, "label").checkpoint()
    counts = labels.groupBy("label").agg(F.count("*").alias("n"))
    placed = held.select("key", "node").join(labels, "node").join(counts, "label")
    placed = placed.select("key", "node", "home", "part", "label", F.struct("n", "label").alias("rank")).checkpoint()
    mixed = placed.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("key").checkpoint()
    if mixed.isEmpty():
        return links
    placed = placed.join(small_side(mixed, SMALL_IDS), "key")
    # Of two components the smaller one asks.
    targets = placed.groupBy("key", "home", "part").agg(F.max("rank").alias("top"))
    asks = placed.select("key", "node", "label", "rank").join(targets, "key").where("rank < top").select("home", "part", "node", "label").distinct().checkpoint()
    members = labels.join(asks.select("home", "part").distinct(), ["home", "part"], "left_semi")
    return links.unionAll(_compare(members, asks, sets, percent).checkpoint())


def similar_groups(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Two documents are linked when their sets share ``percent`` % of the shingles they have
    together; ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included.  Texts without words (null, empty, blank) have no shingles and no links.
    Repeated rows stay repeated, and rows that share an id count as one document.  Rows without
    an id belong to the component of a document with the same set, or to none (null).  Columns
    besides these two are ignored.  Shingles are compared by 64-bit hashes.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    prints = _with_sets(docs, shingle_words, percent).checkpoint()
    first = prints.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("hashes").alias("hashes")).checkpoint()
    roots = linked_components(_links(docs, first.where("node IS NOT NULL"), shingle_words, percent))
    linked = roots.join(roots.groupBy("root").agg(F.min("node").alias("component_id")), "root").select("node", "component_id")
    named = first.select("digest", "node").join(linked, "node", "left").select("digest", F.coalesce("component_id", "node").alias("component_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    found = prints.where("n_shingles > 0").join(named, "digest").select(*columns)
    return found.unionByName(prints.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
