"""The shingle join against comparing all pairs.  All texts are made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from medalstar.llm import shingle_join


def shingles(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def prose(seed, n):
    pick = random.Random(seed)
    return [pick.choice(["ba", "Ko", "lú", "me", "ni", "ra", "st", "ve"]) + pick.choice(["ab", "ec", "id", "of", "uß"]) for _ in range(n)]


def edited(words, n, seed):
    pick, words = random.Random(seed), list(words)
    for k in range(n):
        words[pick.randrange(len(words))] = f"new{seed}x{k}"
    return words


def plain(docs, percent):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    links = [
        (i, j)
        for i, j in itertools.combinations(sets, 2)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return sorted((i, len(sets[i]), group[i]) for i in sets)


@pytest.fixture(scope="module")
def docs():
    """Copies, chains of edits, texts around a common one, short texts, odd ones, and unrelated ones."""
    base, chain = prose(1, 200), [prose(2, 150)]
    texts = [base, base, *[edited(base, k % 9, k) for k in range(80)]]
    for k in range(25):
        chain.append(edited(chain[-1], 2, 100 + k))
    texts += chain + [prose(3, 40)[: 40 - k] for k in range(15)] + [prose(4, n) for n in (1, 1, 2, 3, 9, 11, 12, 13, 14)]
    texts += [base[:100] + prose(k, 100) for k in range(50, 60)] + [prose(k, 20 * k) for k in range(70, 90)]
    found = [None, "", " \n\t", "one", "ONE", "one two", "One\ntwo", *[" ".join(t) for t in texts], "the " * 500, "The " * 40]
    order = random.Random(9).sample(range(5000), len(found))
    return list(zip(order, found))


@pytest.mark.parametrize("percent", [90, 80, 97])
def test_groups_equal_those_of_all_pairs(spark, docs, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP_DOCS", 20)
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", 3000)
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, node int, digest string").repartition(6)
    rows = shingle_join.similar_groups(frame, percent).collect()
    assert sorted(map(tuple, rows)) == plain(docs, percent)


@pytest.mark.parametrize("percent", [60, 80, 90, 95])
def test_similar_sets_have_a_part_in_common(percent):
    pick = np.random.default_rng(percent)
    for n in [*range(1, 60), *pick.integers(60, 3000, 60).tolist()]:
        first = np.unique(pick.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
        for added in range(n + 1):
            # Take away as many as similarity allows beside what is added.
            gone = next((g for g in range(n, -1, -1) if 100 * (n - g) >= percent * (n + added)), None)
            if gone is None:
                break
            if added % max(1, n // 20) or gone + added == 0:
                continue
            new = pick.integers(0, 2**63, added).astype(np.uint64) * np.uint64(2) + np.uint64(1)
            second = np.unique(np.r_[pick.permutation(first)[gone:], new])
            assert set(shingle_join.part_keys(first, percent).tolist()) & set(shingle_join.part_keys(second, percent).tolist()), (n, gone, added)


def test_repeated_rows_and_missing_ids(spark, docs):
    texts = dict(docs)
    base = next(t for t in texts.values() if t and len(t) > 900)
    near = " ".join(edited(base.split(), 1, 5))
    rows = [(5, base), (5, base), (3, near), (None, base), (None, "none has this text"), (None, None), (9, "other"), (9, "texts here")]
    got = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in got), key=repr) == sorted(
        [(5, 3), (5, 3), (3, 3), (None, 3), (None, None), (None, None), (9, 9), (9, 9)], key=repr
    )


def test_empty_table(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
