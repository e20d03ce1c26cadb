"""Drawing the documents that look most like a target, by importance resampling.

Words (or short runs of them) are hashed into a fixed number of buckets, and each bucket's
gain is how much more often target texts use it than all documents do.  A document's weight
is its mean gain; with seeded Gumbel noise on top, taking the highest scores draws documents
without replacement in proportion to their importance.

The gains fit into one small array, with which each task scores its texts.  The score at
which the draw ends is found without sorting all scores: a quantile sketch brackets it,
exact counts outside the bracket prove or widen it, and only the bracket is put in order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalstar.llm.batches import LOWER, Remembered, text_slices, word_blocks
from medalstar.operators.numbering import number_rows
from medalstar.session import checkpoint_root

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
SKETCH_ACCURACY = 10_000
# ASCII digits and letters, and every character beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _bucket(feature: bytes) -> int:
    return crc32(feature) % BUCKETS


def feature_buckets(text: bytes | None, max_run: int, buckets: Remembered) -> Iterator[tuple[int, np.ndarray]]:
    """For each block of a UTF-8 text, its number of words and the buckets of their runs of 1 to ``max_run``."""
    before = []
    for words in word_blocks((text or b"").translate(LOWER), _WORD):
        found = list(map(buckets.__getitem__, words))
        for size in range(2, max_run + 1):
            run = before[1 - size :] + words
            found += [buckets[b" ".join(run[i : i + size])] for i in range(len(run) - size + 1)]
        yield len(words), np.array(found, np.int64)
        before = (before + words)[1 - max_run :] if max_run > 1 else []


def bucket_counts(texts: DataFrame, max_run: int = 1) -> np.ndarray:
    """How often each bucket's features occur in all of ``texts (text)``.

    Each task sends one row a bucket at most, and the result is one number a bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, buckets = np.zeros(BUCKETS, np.int64), Remembered(_bucket)
        for part in text_slices(batches, "text"):
            for text in part["text"]:
                for _, found in feature_buckets(text.as_py(), max_run, buckets):
                    total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the log ratio of its smoothed shares in target and in all texts."""
    all_features, target_features = float(everywhere.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(everywhere.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_features / ((s + 1.0) * target_features))) for s, t in pairs], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, max_run: int = 1) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for every row of ``docs``; weight is the floored mean gain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Remembered(_bucket)
        for part in text_slices(batches, "text"):
            rows = []
            for text in part["text"]:
                words = features = gain = 0
                for n, found in feature_buckets(text.as_py(), max_run, buckets):
                    words, features, gain = words + n, features + len(found), gain + int(gains[found].sum())
                rows.append((words, features, gain // features if features else 0))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(doc_id: str = "doc_id", seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id (a null id counts as an empty one)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def cutoff(scored: DataFrame, n: int, accuracy: int = SKETCH_ACCURACY) -> tuple[int, object]:
    """Score and ``doc_id`` of the ``n``-th row of ``scored`` by falling score, ties by rising ``doc_id``.

    ``n`` is from 1 to the number of rows.
    """
    share, margin = n / scored.count(), 2.0 / accuracy
    while True:
        ends = [max(0.0, 1 - share - margin), min(1.0, 1 - share + margin)]
        low, high = scored.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        # At the ends of the range the bracket is open, so a wide enough one always holds.
        low, high = low if ends[0] > 0 else -(2**62), high if ends[1] < 1 else 2**62
        above, upto = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < n <= upto:
            break
        margin *= 4
    bracket = scored.where(F.col("score").between(low, high)).select((-F.col("score")).alias("down"), "doc_id")
    last = number_rows(bracket, ["down", "doc_id"], "place").where(F.col("place") == n - above).first()
    return -last["down"], last["doc_id"]


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, max_run: int = 1, seed: int = SEED
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs (doc_id, text)``.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are drawn: those
    with the highest scores, which ``rank`` numbers from 1.  Other rows have no rank.
    ``target`` needs a column ``text``; further columns of both tables are ignored.

    Texts without words (null, empty) have weight 0 and are never drawn.  Repeated rows take
    part one by one; rows that share an id share their noise.  An empty target weighs all
    features by their rarity alone.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, max_run), bucket_counts(target, max_run))
    scored = weigh(docs, gains, max_run).withColumn("score", F.col("weight") + noise(seed=seed)).checkpoint()
    columns, fit = ["doc_id", "n_features", "weight", "score"], F.col("n_words") >= min_words
    n = percent * scored.where(fit).count() // 100
    if n == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, doc_id = cutoff(scored.where(fit), n)
    tied = F.lit(True) if doc_id is None else F.coalesce(F.col("doc_id") <= F.lit(doc_id), F.lit(False))
    drawn = fit & ((F.col("score") > score) | ((F.col("score") == score) & tied))
    ranked = number_rows(scored.where(drawn).select(*columns, (-F.col("score")).alias("down")), ["down", "doc_id"], "rank")
    # Copies of the last row drawn may stand behind the cutoff.
    ranked = ranked.select(*columns, F.when(F.col("rank") <= n, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*columns), allowMissingColumns=True)
