"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are hashed to leaves.  Within each source the leaves stand in order, and every
``FAN_OUT`` consecutive nodes become one node a level higher, until one is left, the
source's subroot.  The subroots are joined in the same way into the root.

A level is made by pivoting nodes into slots: conditional aggregates put each child of a
parent into the column of its place.  The columns joined are what the parent hashes, and
joined without a child's own column they are that child's siblings.  So proofs are read off
the same rows that build the tree, and only a parent's proof is ever sent to its children.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalstar.operators.numbering import number_rows
from medalstar.operators.star import small_side
from medalstar.session import checkpoint_root

FAN_OUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SLOTS = [f"slot{k}" for k in range(FAN_OUT)]
# What stands before and after a node among its parent's children, then the same for its
# parent, and so on up to the root.
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """The parents of ``nodes (tree, place, size, node)`` with their children in slots.

    ``place`` counts from 0 within a tree, ``size`` is the number of its nodes on this level,
    and ``node`` is a struct with the ``digest``.  A tree's only node has no parent.
    """
    own = F.col("place") % FAN_OUT
    children = [F.max(F.when(own == k, F.col("node"))).alias(slot) for k, slot in enumerate(SLOTS)]
    parent = F.floor(F.col("place") / FAN_OUT).alias("place")
    rows = nodes.where("size > 1").groupBy("tree", parent).agg(F.ceil(F.max("size") / FAN_OUT).alias("size"), *children)
    return rows.withColumn("node", F.struct(F.sha2(F.concat_ws("", *[f"{slot}.digest" for slot in SLOTS]), 256).alias("digest")))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, stored, and the last node ``(tree, digest)`` of each tree."""
    levels, tops = [], [nodes.where("size = 1").select("tree", "node.digest")]
    while True:
        nodes = _parents(nodes).checkpoint()
        if nodes.isEmpty():
            return levels, reduce(DataFrame.unionAll, tops)
        levels.append(nodes)
        tops.append(nodes.where("size = 1").select("tree", "node.digest"))


def _children(parents: DataFrame, proven: DataFrame) -> DataFrame:
    """``(tree, place, node, path)`` for each child of ``parents``, whose paths ``proven`` holds."""
    digests = [F.col(f"{slot}.digest") for slot in SLOTS]

    def child(k: int) -> Column:
        around = F.struct(F.concat_ws("", *digests[:k]).alias("before"), F.concat_ws("", *digests[k + 1 :]).alias("after"))
        return F.struct((F.col("place") * FAN_OUT + k).alias("place"), F.col(SLOTS[k]).alias("node"), around.alias("around"))

    present = F.filter(F.array(*map(child, range(FAN_OUT))), lambda c: c["node"].isNotNull())
    found = parents.join(proven, ["tree", "place"]).select("tree", F.explode(present).alias("child"), "path")
    return found.select("tree", "child.place", "child.node", F.concat(F.array("child.around"), "path").alias("path"))


def _prove(nodes: DataFrame, levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """``(tree, node, path)`` for all lowest ``nodes``; ``tops (tree, path)`` has the path of each tree's last node."""
    proven = None
    for level in reversed(levels):
        last = level.where("size = 1").select("tree", "place").join(small_side(tops), "tree")
        proven = last if proven is None else last.unionByName(proven.select("tree", "place", "path"))
        proven = _children(level, proven)
    alone = nodes.where("size = 1").join(small_side(tops), "tree").select("tree", "node", "path")
    return alone if proven is None else alone.unionByName(proven.select("tree", "node", "path"))


def prove(leaves: DataFrame, order_by: Sequence[str] = ("doc_id", "leaf")) -> DataFrame:
    """Every row of ``leaves (source, leaf, ...)`` with its ``subroot``, the ``root``, and its ``path`` to it.

    Leaves of a source ascend by ``order_by``, NULLs last; repeated rows are leaves of their
    own.  Sources follow each other by the UTF-8 bytes of their names, the null one first.
    An empty table has no root and gives no rows.
    """
    checkpoint_root(leaves.sparkSession)
    # "-" sorts before "=", so the source without a name comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    rows = leaves.select(tree.alias("tree"), *order_by, F.struct(F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row")).alias("node"))
    rows = rows.checkpoint()
    sizes = rows.groupBy("tree").agg(F.count("*").alias("size")).checkpoint()
    placed = number_rows(rows, order_by, "number", within=["tree"]).join(small_side(sizes), "tree")
    nodes = placed.select("tree", (F.col("number") - 1).alias("place"), "size", "node").checkpoint()
    levels, subroots = _grow(nodes)

    subroots = subroots.checkpoint()
    count = subroots.count()
    upper = number_rows(subroots, ["tree"], "number").select(
        F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(count).alias("size"), F.struct("digest", F.col("tree").alias("source")).alias("node")
    ).checkpoint()
    upper_levels, top = _grow(upper)
    root = top.first()
    proven = _prove(upper, upper_levels, top.select("tree", F.array().cast(PATH).alias("path")))
    tops = proven.select(F.col("node.source").alias("tree"), "path").checkpoint()

    found = _prove(nodes, levels, tops).join(small_side(subroots), "tree")
    return found.select("node.row.*", F.col("digest").alias("subroot"), F.lit(root["digest"] if root else None).alias("root"), "path")


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf digest leads to along a path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column | str) -> Column:
    """The digest of all siblings on a path, from the leaf's own up to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _occurrences(docs: DataFrame, columns: Sequence[str], leaf: str) -> DataFrame:
    """``(source, doc_id, copy, leaf)``: rows that share an id are told apart by their digests' order."""
    leaves = docs.select("source", "doc_id", leaf_digest(columns).alias(leaf))
    return leaves.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(leaf)))


def verify_copy(docs: DataFrame, copy: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Check each row of ``copy`` against the manifest of ``docs``, by ``doc_id``.

    Returns for every row of ``docs``: ``doc_id, leaf, subroot, root, proof_sha256``, the
    ``folded_root`` that the copy's row leads to along the original siblings, and
    ``verified``, whether that is the root.  A row that the copy lacks has no folded root and
    is not verified; rows that only the copy has are left out.  Rows that share an id, or
    lack one, are matched in the order of their digests.  Columns besides ``columns`` are
    ignored.
    """
    original = _occurrences(docs, columns, "leaf")
    claimed = _occurrences(copy, columns, "claimed").select(F.col("doc_id").alias("id"), F.col("copy").alias("number"), "claimed")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("number"))
    proven = prove(original.join(claimed, same, "left").select("source", "doc_id", "leaf", "claimed"))
    folded = proven.withColumn("folded_root", fold("claimed", "path"))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), "folded_root", verified)
