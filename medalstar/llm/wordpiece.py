"""Counting word pieces without building them.

Greedy longest-match-first splitting takes, again and again, the longest vocabulary entry
that begins what is left of a word.  The vocabulary becomes a trie in which every node also
knows where to go on when the next character does not fit, and how many pieces are
complete by then.  One pass over a word's characters then gives its number of pieces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.llm.batches import Remembered, text_slices
from medalstar.llm.vocabulary import byte_letters

_split = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+").findall
# Marks the end of a word, as an entry's suffix says it.
END = "\x00"


class PieceCounter:
    """Greedy piece counts over a vocabulary whose entries may stand anywhere in a word."""

    def __init__(self, vocabulary: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        entry = [False]
        for word in vocabulary:
            node = 0
            for char in word:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    entry.append(False)
                node = self.next[node][char]
            entry[node] = node > 0
        # Where to go on from a node when a character does not fit; -1 if the word has no split.
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for char, node in self.next[parent].items():
                    below.append(node)
                    if entry[node]:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    at, pieces = self.fail[parent], self.popped[parent]
                    while at >= 0 and char not in self.next[at]:
                        at, pieces = self.fail[at], pieces + self.popped[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.next[at][char], pieces
            level = below

    def count(self, word: str) -> int:
        """The number of pieces of a word, 0 if it cannot be split."""
        node, pieces = 0, 0
        for char in word:
            while char not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 0
            node = self.next[node][char]
        while node > 0:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces if node == 0 else 0


@lru_cache(maxsize=2)
def _counter(definition: str) -> Remembered:
    """Counts of (pieces, words without a split) for what stands between white space."""
    tokenizer = json.loads(definition)
    model, letters = tokenizer["model"], byte_letters()
    by_bytes = '"ByteLevel"' in json.dumps(tokenizer["pre_tokenizer"])
    suffix = model.get("end_of_word_suffix") or ""
    entries = (entry.removesuffix(suffix) + END if suffix and entry.endswith(suffix) else entry for entry in model["vocab"])
    counter = PieceCounter(entries)

    def spelled(word: str) -> str:
        return ("".join([letters[b] for b in word.encode()]) if by_bytes else word) + END * bool(suffix)

    def count(text: bytes) -> tuple[int, int]:
        counts = [counter.count(spelled(word)) for word in _split(text.decode("utf-8", "replace").lower())]
        return sum(c or 1 for c in counts), counts.count(0)

    return Remembered(count)


def token_counts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``(doc_id, n_words, n_tokens, n_unknown)`` for every row of ``docs (doc_id, text)``.

    The vocabulary is that of a tokenizer definition in JSON.  Texts are lower-cased; runs
    of letters, single digits and runs of signs are split into pieces on their own.
    ``n_words`` counts what stands between white space.  What cannot be split counts as one
    token and is told in ``n_unknown``.  A null text has no words.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counter(definition)
        for part in text_slices(batches, "text"):
            rows = np.zeros((part.num_rows, 3), np.int64)
            for row, text in zip(rows, part["text"]):
                words = (text.as_py() or b"").split()
                if words:
                    tokens, unknown = zip(*map(counts.__getitem__, words))
                    row[:] = len(words), sum(tokens), sum(unknown)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, rows.T)], ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_tokens long, n_unknown long"
    )
