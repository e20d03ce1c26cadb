"""An index of 64-bit codes in Gray order, for finding all codes within a few bits.

Codes that lie next to each other in Gray order share most of their bits.  Runs of
neighbours are gathered under a node that keeps the bits all of them share, runs of nodes
under a higher node, and so on.  A search adds up differing bits on its way down and
leaves out a whole group as soon as the sum is too large.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
# Codes searched for at a time; bounds the memory of a search.
BLOCK = 4096
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, tree: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Nodes from the leaves up: first child, end of children, shared bits, their values, tree."""
    n = np.arange(len(codes))
    levels = [(n, n + 1, np.full(len(codes), ALL_BITS), codes, tree)]
    ones, zeros = codes, ~codes
    while True:
        first = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
        if len(first) == len(tree):
            return levels
        place = np.arange(len(tree)) - np.repeat(first, np.diff(np.r_[first, len(tree)]))
        start = np.flatnonzero(place % FAN_OUT == 0)
        ones, zeros = np.bitwise_and.reduceat(ones, start), np.bitwise_and.reduceat(zeros, start)
        stop, tree = np.r_[start[1:], len(tree)], tree[start]
        levels.append((start, stop, ones | zeros, ones, tree))


def close_pairs(codes: np.ndarray, tree: np.ndarray, max_bits: int):
    """Yield index pairs (i, j), i < j, of codes of one tree that differ in at most ``max_bits`` bits.

    ``codes`` is sorted by tree and then by Gray rank.
    """
    if len(codes) == 0:
        return
    levels = _levels(codes, tree)
    roots = levels[-1][4]
    for begin in range(0, len(codes), BLOCK):
        query = np.arange(begin, min(begin + BLOCK, len(codes)))
        node = np.searchsorted(roots, tree[query])
        seen, bits = np.zeros(len(query), np.uint64), np.zeros(len(query), np.uint8)
        for depth in range(len(levels) - 1, -1, -1):
            start, stop, shared, values, _ = levels[depth]
            bits = bits + np.bitwise_count((codes[query] ^ values[node]) & shared[node] & ~seen)
            near = bits <= max_bits
            query, node, bits = query[near], node[near], bits[near]
            if depth == 0:
                later = node > query
                yield query[later], node[later]
                break
            seen, first, count = shared[node], start[node], stop[node] - start[node]
            spread = np.repeat(np.arange(len(node)), count)
            node = np.arange(len(spread)) - np.repeat(np.cumsum(count) - count, count) + first[spread]
            query, bits, seen = query[spread], bits[spread], seen[spread]


def nearest_roots(codes: np.ndarray, tree: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the index of the first code it reaches through close pairs of its tree."""
    pairs = [np.stack(p) for p in close_pairs(codes, tree, max_bits)]
    root = np.arange(len(codes))
    a, b = np.concatenate(pairs, axis=1) if pairs else (root[:0], root[:0])
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
