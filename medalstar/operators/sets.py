"""Unions and value domains."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name and remove repeats (NULL equals NULL)."""
    return union_all(dfs).distinct()


def value_domain(dfs: Sequence[DataFrame], cols: Sequence[str], name: str, keep_null: bool = False) -> DataFrame:
    """The distinct values found in several columns of several tables, as one column.

    Each table is scanned once: its columns are unpivoted with ``explode`` and reduced
    by a partial aggregation before the shuffle.
    """
    parts = [df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name)) for df in dfs]
    values = union_all(parts)
    if not keep_null:
        values = values.where(F.col(name).isNotNull())
    return values.distinct()
