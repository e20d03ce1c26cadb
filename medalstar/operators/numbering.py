"""Numbering the rows of a large table in order, with no task holding more than one range.

A sample of the keys gives limits that cut the rows into ranges of about equal size.  The
limits are constants from then on, so a row falls into the same range whenever the table
is read.  Rows are numbered inside their range, and each range is shifted by the number of
rows in the ranges before it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalstar.operators.shaping import constant

# Keys sampled for each range; more of them make the ranges more even.
SAMPLED_KEYS = 50


def _key(values: Sequence[Column]) -> Column:
    """Columns as one value that compares like them, NULLs last."""
    return F.struct(*[part for value in values for part in (value.isNull(), value)])


def range_limits(df: DataFrame, order_by: Sequence[str], ranges: int) -> list[tuple]:
    """At most ``ranges - 1`` keys, in ascending order, that part the rows of ``df`` about evenly.

    The keys are cut to the leading columns that suffice for that: to the first, unless one of
    its values would fill more than half a range.
    """
    keys = df.select(*order_by)
    rows = keys.count()
    if rows == 0 or ranges <= 1:
        return []
    sample = keys.sample(min(1.0, SAMPLED_KEYS * ranges / rows), seed=7).orderBy(*[F.asc_nulls_last(c) for c in order_by])
    found = [tuple(row) for row in sample.collect()]
    cut, most = found, max(1, len(found) // (2 * ranges))
    for columns in range(1, len(order_by) + 1):
        cut = [key[:columns] for key in found]
        if all(len(list(same)) <= most for _, same in groupby(cut)):
            break
    places = sorted({len(cut) * k // ranges for k in range(1, ranges)})
    return [limit for limit, _ in groupby(cut[place] for place in places)] if cut else []


def with_range(df: DataFrame, order_by: Sequence[str], limits: Sequence[tuple]) -> DataFrame:
    """``df`` with ``__range``: how many ``limits`` lie below a row's key, from 0.

    A row is first compared with the heads of blocks of limits, then with those of one block,
    so its work grows with the root of their number.
    """
    if not limits:
        return df.withColumn("__range", F.lit(0))
    leading = order_by[: len(limits[0])]
    kinds = [df.schema[c].dataType for c in leading]
    keys = [_key([constant(value, kind) for value, kind in zip(limit, kinds)]) for limit in limits]
    step = math.isqrt(len(keys) - 1) + 1
    heads, blocks = F.array(*keys[::step]), F.array(*[F.array(*keys[i : i + step]) for i in range(0, len(keys), step)])

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda limit: limit < F.col("__key")))

    keyed = df.withColumn("__key", _key([F.col(c) for c in leading])).withColumn("__block", below(heads) - 1)
    place = F.when(F.col("__block") < 0, 0).otherwise(F.col("__block") * step + below(F.get(blocks, F.col("__block"))))
    return keyed.withColumn("__range", place).drop("__key", "__block")


def number_rows(df: DataFrame, order_by: Sequence[str], name: str, ranges: int | None = None, within: Sequence[str] = (), in_order: bool = False) -> DataFrame:
    """Number the rows 1..n in ascending ``order_by`` (NULLs last), as bigint column ``name``.

    With ``within`` the numbers start anew in each group of these columns, where NULL is a
    group like others; a group of any size is spread over as many ranges as it fills.
    ``ranges`` is by default the session's number of shuffle partitions.  ``df`` is read
    three times, so store it first if it is costly.  Rows equal in all these columns share
    a range; their order among each other is open.

    With ``in_order`` the rows also come out sorted, by ``within`` and ``order_by``: each task
    holds the range that follows that of the task before.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*within, *order_by]
    placed = with_range(df, keys, range_limits(df, keys, ranges))
    window = Window.partitionBy("__range", *within).orderBy(*[F.asc_nulls_last(c) for c in order_by])
    dealt = placed.repartitionById(ranges, "__range") if in_order else placed
    local = dealt.withColumn("__local", F.row_number().over(window))
    sizes = placed.groupBy("__range", *within).agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(*within).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("__before", F.sum("__size").over(earlier)).where("__before IS NOT NULL")
    # Only a group that began in an earlier range has rows before it: one at most in each range.
    before = before.select(F.col("__range").alias("__at"), *[F.col(c).alias(f"__in{i}") for i, c in enumerate(within)], "__before")
    same = local["__range"] == before["__at"]
    for i, c in enumerate(within):
        same = same & local[c].eqNullSafe(before[f"__in{i}"])
    number = (F.col("__local") + F.coalesce("__before", F.lit(0))).cast("bigint").alias(name)
    return local.join(F.broadcast(before), same, "left").select(number, *[local[c] for c in df.columns if c != name])
