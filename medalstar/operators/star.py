"""Star-schema building blocks: surrogate keys and dimension lookups.

Dimensions hold distinct values, so they are small; but "small" is checked, not
assumed.  ``small_side`` counts a dimension (cheap once it is a stored table) and hints
a broadcast only under a row limit; above it the join is left to the planner, which
shuffles both sides instead of shipping a large table to every task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalstar.operators.numbering import number_rows

# Broadcast a dimension only when it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 100_000


def surrogate_key(df: DataFrame, order_by: Sequence[str] | str, name: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ascending ``order_by`` (NULLs last), as bigint.

    By default the numbering is one window over all rows, which runs in a single task:
    right for a dimension of distinct values.  With ``partitions`` the rows are numbered
    in that many ranges (see ``numbering``), so no task holds more than one of them.
    """
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    if partitions and partitions > 1:
        return number_rows(df, cols, name, partitions)
    window = Window.orderBy(*[F.asc_nulls_last(c) for c in cols])
    return df.select(F.row_number().over(window).cast("bigint").alias(name), *df.columns)


def extend_keys(known: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``known`` and the rows of ``found`` that it lacks, with the next free keys.

    Both have the same columns.  Keys that ``known`` gives never change; new rows are numbered
    on in the order of their keys in ``found``.  For dimensions of bounded domains.
    """
    values = [c for c in known.columns if c != key]
    theirs = known.select(*[F.col(c).alias(f"__{c}") for c in values])
    fresh = found.join(theirs, reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in values]), "left_anti")
    used = known.agg(F.max(key)).first()[0] or 0
    number = (F.row_number().over(Window.orderBy(key)) + used).cast("bigint")
    return known.unionByName(fresh.withColumn(key, number).select(*known.columns))


def row_counts(dfs: Sequence[DataFrame]) -> list[int]:
    """Row counts of several DataFrames, computed by one job."""
    if not dfs:
        return []
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, df in enumerate(dfs)]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    found = {row["i"]: row["n"] for row in counted.collect()}
    return [found[i] for i in range(len(dfs))]


def small_sides(dims: Sequence[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """Each dimension with a broadcast hint if it has at most ``max_rows`` rows."""
    return [F.broadcast(d) if n <= max_rows else d for d, n in zip(dims, row_counts(dims))]


def small_side(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if it has at most ``max_rows`` rows."""
    return small_sides([dim], max_rows)[0]


def _on(left: DataFrame, right: DataFrame, pairs: Mapping[str, str]) -> Column:
    cond = None
    for lcol, rcol in pairs.items():
        term = left[lcol] == right[rcol]
        cond = term if cond is None else cond & term
    return cond


def lookup_left(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    take: Mapping[str, str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    how: str = "left",
    size_checked: bool = False,
) -> DataFrame:
    """Attach dimension columns by equality on ``on`` ({fact column: dim column}).

    ``take`` maps dimension columns to output names.  NULL keys never match.  With
    ``how="left"`` unmatched rows keep NULLs; ``how="inner"`` drops them.  With
    ``size_checked`` the caller has already decided on a broadcast hint for ``dim``.
    """
    right = dim.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(on.values())], *[F.col(c).alias(o) for c, o in take.items()])
    if not size_checked:
        right = small_side(right, max_rows)
    keyed = {lcol: f"__k{i}" for i, lcol in enumerate(on)}
    joined = df.join(right, _on(df, right, keyed), how)
    return joined.drop(*keyed.values())


def lookup_roles(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, Mapping[str, str]],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    how: str = "left",
) -> DataFrame:
    """Join one dimension once per role: ``{fact column: {dim column: output name}}``.

    For example pickup and drop-off zones against one location dimension.
    """
    out = df
    for fact_col, take in roles.items():
        out = lookup_left(out, dim, {fact_col: key}, take, max_rows, how)
    return out


def lookup_required(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Mapping[str, str], Mapping[str, str]]],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Keep only rows that match every dimension, attaching the taken columns.

    Each lookup is ``(dim, on, take)`` as for ``lookup_left``; the joins are inner.
    All dimension sizes are checked by one counting job.
    """
    checked = small_sides([dim for dim, _, _ in lookups], max_rows)
    out = df
    for dim, (_, on, take) in zip(checked, lookups):
        out = lookup_left(out, dim, on, take, max_rows, how="inner", size_checked=True)
    return out


def denormalize(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, Mapping[str, str], Mapping[str, str]]],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner star join bringing dimension attributes back to fact rows."""
    return lookup_required(fact, dims, max_rows)


def cross_dimension(df: DataFrame, dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pair every row with every row of a dimension (``rows x dim rows`` out).

    A dimension of at most ``max_rows`` rows is sent to every task; a larger one is paired
    partition by partition.
    """
    return df.crossJoin(small_side(dim, max_rows))
