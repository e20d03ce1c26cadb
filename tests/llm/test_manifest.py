"""The Merkle manifest against a plain version.  All rows are made up for the tests."""

import hashlib

import pytest

from medalstar.llm import manifest

KIND = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf int, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree_of(nodes):
    """The top of ``nodes`` and for each its siblings, level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(at):
            run, own = runs[place // 16], place % 16
            siblings[leaf].append(("".join(run[:own]), "".join(run[own + 1 :])))
            at[leaf] = place // 16
        nodes = [digest(*run) for run in runs]
    return nodes[0], siblings


def plain(rows, copy):
    """Expected rows of ``verify_copy`` where ids are unique."""
    claims = {row[0]: leaf_of(row) for row in copy}
    sources = sorted({row[3] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        members = sorted((row for row in rows if row[3] == source), key=lambda row: row[0])
        trees[source] = members, *tree_of([leaf_of(row) for row in members])
    root, above = tree_of([trees[s][1] for s in sources])
    expected = set()
    for number, source in enumerate(sources):
        members, subroot, siblings = trees[source]
        for row, own in zip(members, siblings):
            path, node = own + above[number], claims.get(row[0])
            proof = digest(*[before + after for before, after in path])
            for before, after in path:
                node = node and digest(before, node, after)
            expected.add((row[0], leaf_of(row), subroot, root, proof, node, node == root))
    return expected


@pytest.fixture(scope="module")
def rows():
    """Sources of 1, 16, 17 and 300 rows, one without a name, and null or empty values."""
    sizes = {"one": 1, None: 18, "sixteen": 16, "Sëventeen": 17, "": 2, "big": 300} | {f"s{k}": 1 for k in range(20)}
    found = []
    for source, size in sizes.items():
        for k in range(size):
            n = len(found)
            found.append((n * 37 % 10_007, [f"Text {n}", "", None, "Ünï\n" * 9][n % 4], [None, "en"][n % 2], source, [n, None][n % 3 == 0], 1, "x"))
    return found


def test_verify_copy_equals_a_plain_version(spark, rows):
    changed = [(row[0], row[1] and row[1].lower(), *row[2:]) for row in rows if row[0] % 7]
    docs, copy = (spark.createDataFrame(part, KIND).repartition(5) for part in (rows, changed))
    got = manifest.verify_copy(docs, copy).collect()
    assert len(got) == len(rows)
    assert set(map(tuple, got)) == plain(rows, changed)


@pytest.mark.parametrize("size", [1, 2])
def test_small_tables(spark, rows, size):
    docs = spark.createDataFrame(rows[:size], KIND)
    assert set(map(tuple, manifest.verify_copy(docs, docs).collect())) == plain(rows[:size], rows[:size])


def test_repeated_and_missing_ids_verify_against_themselves(spark, rows):
    odd = rows[:5] * 3 + [(None, *rows[5][1:]), (None, *rows[6][1:]), (rows[0][0], *rows[7][1:])]
    docs = spark.createDataFrame(odd, KIND)
    got = manifest.verify_copy(docs, docs.repartition(3)).collect()
    assert len(got) == len(odd) and all(row["verified"] for row in got)
    assert len({row["root"] for row in got}) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], KIND)
    assert manifest.verify_copy(docs, docs).count() == 0
