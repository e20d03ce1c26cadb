"""Sorts, global and per-group latest-n selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from medalstar.operators.shaping import constant


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def _latest_first(df: DataFrame, order_by: str, tie_break: Sequence[str] | None) -> list[Column]:
    """Descending ``order_by``, then the tie-break columns, so the order is total.

    A total order makes the selection the same on every attempt of a task and under any
    partitioning; by default every other column breaks ties.
    """
    rest = [c for c in df.columns if c != order_by] if tie_break is None else list(tie_break)
    return [F.desc_nulls_last(order_by)] + [F.asc_nulls_last(c) for c in rest]


def _ensure_group_limit(spark: SparkSession, n: int) -> None:
    """Let the optimizer cut each group to ``n`` rows inside every task, before the shuffle."""
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if 0 <= current < n:
        spark.conf.set(key, str(n))


# Rows one task may have to order at any level: fan-in x n.
MAX_ROWS_PER_GROUP = 10_000_000


def _fan_in(n: int, fan_in: int | None) -> int:
    if fan_in is not None:
        return max(2, fan_in)
    return max(2, min(100, MAX_ROWS_PER_GROUP // max(1, n)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, fan_in: int | None = None) -> DataFrame:
    """The first ``n`` rows of each group of ``keys`` under ``order`` (all rows if fewer).

    Rows are first cut to ``n`` per group inside each input task; then the tasks' rows are
    merged ``fan_in`` at a time, twice, each merge keeping ``n`` rows per group, and a last
    ranking over the whole group decides.  It sees ``n`` rows of every ``fan_in ** 2``
    tasks, however large the group (a day holding a third of all trips), and is exact for
    any number of tasks.  With a total ``order`` the kept rows do not depend on the
    partitioning.
    """
    _ensure_group_limit(df.sparkSession, n)
    merge, rank, task = _fan_in(n, fan_in), "__rank", "__task"
    out = df.withColumn(task, F.spark_partition_id())
    for group in ([*keys, F.floor(F.col(task) / merge)], [*keys, F.floor(F.col(task) / merge**2)], list(keys)):
        window = Window.partitionBy(*group).orderBy(*order)
        out = out.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= n).drop(rank)
    return out.drop(task)


def _buckets(df: DataFrame, column: str) -> list[Column]:
    """Ever finer groups of a column's values, in the values' order; the last are the values."""
    value, kind = F.col(column), df.schema[column].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return [*[F.date_trunc(unit, value).cast(kind) for unit in ("hour", "second")], value]
    return [value]


def cut_value(df: DataFrame, column: str, n: int) -> tuple[object, int] | None:
    """The ``n``-th largest value of ``column`` and how many rows lie above it.

    None when fewer than ``n`` rows have a value.  Values are never sorted: rows are counted
    per bucket (for times, per hour), then per finer bucket inside the one that holds the
    ``n``-th, down to single values.  Each count reads one column, and filters on it.
    """
    kind, above = df.schema[column].dataType, 0
    inside = df.select(column).where(F.col(column).isNotNull())
    for bucket in _buckets(df, column):
        counts = inside.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
        upto = F.sum("rows").over(Window.orderBy(F.desc("bucket"))).alias("upto")
        held = counts.select("bucket", "rows", upto).where(F.col("upto") >= n - above).orderBy("upto").first()
        if held is None:
            return None
        above += held["upto"] - held["rows"]
        low = constant(held["bucket"], kind)
        inside = inside.where((F.col(column) >= low) & (bucket == low))
    return held["bucket"], above


def last_n(df: DataFrame, order_by: str, n: int, tie_break: Sequence[str] | None = None, fan_in: int | None = None) -> DataFrame:
    """The ``n`` rows latest in ``order_by`` (all rows if fewer); repeats count separately, NULLs come last.

    Counting finds the value at which the selection ends (see ``cut_value``).  Rows above it
    are filtered out of ``df`` with no ranking; only the rows equal to it are ranked, by the
    other columns or ``tie_break``.
    """
    found = cut_value(df, order_by, n)
    if found:
        cut, above = found
        value = constant(cut, df.schema[order_by].dataType)
        certain, tied = df.where(F.col(order_by) > value), df.where(F.col(order_by) == value)
    else:
        certain, tied = df.where(F.col(order_by).isNotNull()), df.where(F.col(order_by).isNull())
        above = certain.count()
    return certain.unionByName(top_n_per_group(tied, [], _latest_first(df, order_by, tie_break), n - above, fan_in))


def last_n_per_group(
    df: DataFrame,
    by: Sequence[str] | str,
    order_by: str,
    n: int,
    tie_break: Sequence[str] | None = None,
    fan_in: int | None = None,
) -> DataFrame:
    """Per group of ``by``, the ``n`` rows latest in ``order_by`` (all rows if fewer).

    Exactly ``min(n, group rows)`` rows per group, and no kept row is earlier than a
    dropped row of its group.  Ties are broken by the other columns (or ``tie_break``),
    so the same rows are kept on every attempt and under any partitioning.
    """
    keys = [by] if isinstance(by, str) else list(by)
    order = _latest_first(df.drop(*[k for k in keys if k != order_by]), order_by, tie_break)
    return top_n_per_group(df, keys, order, n, fan_in)
