"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, what most of a text's word shingles have there.
Documents whose fingerprints differ in few bits are linked, and linked documents form a
group.  Fingerprints are found through a tree in Gray order (see ``gray_index``) whose
upper nodes are bit patterns under fixed masks: two fingerprints within ``max_bits`` bits
agree outside ``max_bits`` of their eight bytes, so they meet under some mask.  Each upper
node is a shuffle key and holds distinct fingerprints only, at most ``2 ** (8 * max_bits)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from medalstar.llm.batches import forget_all, text_slices, whole_groups
from medalstar.llm.components import linked_components
from medalstar.llm.gray_index import gray_rank, nearest_roots
from medalstar.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a UTF-8 text; 0 without words."""
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    line, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    width = min(shingle_words, len(words))
    ends = (starts + sizes - 1)[width - 1 :].tolist()
    hashes = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends)]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(most).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row of ``docs`` with ``code``, the fingerprint as a signed long, in place of ``text``."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_all()
        for part in text_slices(batches, "text"):
            codes = np.array([fingerprint(t.as_py(), shingle_words) for t in part["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*(part[c] for c in others), pa.array(codes.view(np.int64))], [*others, "code"])

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in others)
    return docs.select(*others, F.col("text").cast("binary").alias("text")).mapInArrow(run, f"{kinds}code long")


def close_codes(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``code`` values within ``max_bits`` bits of each other.

    Every pair in reach is connected by links, though not always by one of its own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    free = [sum(0xFF << (8 * byte) for byte in chosen) for chosen in combinations(range(8), max_bits)]
    masks = [int(np.uint64(~bits & 0xFFFFFFFFFFFFFFFF).astype(np.int64)) for bits in free]
    nodes = F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("pattern")) for k, m in enumerate(masks)]))
    under = codes.select("code", nodes.alias("node")).select("node.mask", "node.pattern", "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["mask", "pattern"]):
            mask, pattern, found = (batch[c].to_numpy() for c in ("mask", "pattern", "code"))
            tree = np.cumsum(np.r_[True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
            several = np.bincount(tree)[tree] > 1
            tree, found = tree[several], found[several].view(np.uint64)
            order = np.lexsort((gray_rank(found), tree))
            tree, found = tree[order], found[order]
            root = nearest_roots(found, tree, max_bits)
            moved = root != np.arange(len(root))
            ends = [pa.array(x.view(np.int64)) for x in (found[moved], found[root[moved]])]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return under.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern").mapInArrow(run, "a long, b long")


def _rooted(codes: DataFrame, max_bits: int) -> DataFrame:
    """Distinct ``codes`` with ``root``, which linked ones have in common."""
    roots = linked_components(close_codes(codes.select("code"), max_bits))
    return codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the
    document's own included; it is null where no document of the group has an id.  Texts
    without words (null, empty or blank) have fingerprint 0 and form a group like others.
    Repeated rows stay repeated.  Columns besides these two are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs.select("doc_id", "text"), shingle_words).checkpoint()
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    rooted = _rooted(codes, max_bits)
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = rooted.join(firsts, "root").select("code", "component_id")
    return prints.join(grouped, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with its smallest ``doc_id``.

    All columns are kept.  Of rows that share the smallest id, a hash of the text decides,
    and of rows equal in both, any one stays.  Rows without an id come last.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    rows = fingerprints(keyed, shingle_words).groupBy("code", "doc_id", "version").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "version", "n")).alias("first")
    codes = rows.groupBy("code").agg(first).checkpoint()
    kept = _rooted(codes, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.*").checkpoint()

    def chosen(rows: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["version"])
        return docs.join(rows, same, "left_semi")

    single, repeated = (kept.where(n).select("doc_id", "version") for n in ("n = 1", "n > 1"))
    return chosen(single) if repeated.isEmpty() else chosen(single).unionAll(chosen(repeated).dropDuplicates(["doc_id", "text"]))
