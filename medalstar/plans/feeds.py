"""Feed preparation: raw monthly trip files to prepared feeds, and landing them as bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.functions import to_decimal_comma
from medalstar.operators.ordering import last_n, last_n_per_group
from medalstar.operators.shaping import add_constants, align_columns, filter_since, rename_columns
from medalstar.plans import taxi as T

YELLOW_PER_DAY = 3_000
LATEST_TRIPS = 300_000


def with_pickup_day(df: DataFrame, pickup: str = T.PICKUP) -> DataFrame:
    return df.withColumn("date", F.to_date(F.col(pickup)))


def prepare_yellow(
    raw: DataFrame,
    start: str = T.MONTH_START,
    per_day: int = YELLOW_PER_DAY,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """The prepared yellow feed: pickup day added, pickups from ``start`` on (no upper
    bound), each day's latest ``per_day`` trips, tagged YELLOW.

    Ties at a day's cut are broken by the other columns (or ``tie_break``), so the same
    rows are kept on every run.  Output: the 19 raw columns unchanged, then date, taxi.
    """
    recent = with_pickup_day(filter_since(raw, T.PICKUP, start))
    kept = last_n_per_group(recent, "date", T.PICKUP, per_day, tie_break)
    return add_constants(kept, {"taxi": T.YELLOW}).select(*T.RAW_COLUMNS, "date", "taxi")


def prepare_green(raw: DataFrame, columns: Sequence[str] = T.RAW_COLUMNS) -> DataFrame:
    """The conformed green feed: ``lpep_*`` timestamps renamed, a zero airport fee, pickup
    day and the GREEN tag; aligned to the yellow feed's columns.  No filter, no sampling.
    """
    renamed = rename_columns(raw, T.GREEN_TIMESTAMPS)
    tagged = add_constants(renamed, {"Airport_fee": F.lit(0.0), "taxi": T.GREEN})
    return align_columns(with_pickup_day(tagged), [*columns, "date", "taxi"])


def latest_trips(raw: DataFrame, start: str = T.MONTH_START, n: int = LATEST_TRIPS) -> DataFrame:
    """The ``n`` most recent trips from ``start`` on, with their pickup day."""
    recent = with_pickup_day(filter_since(raw, T.PICKUP, start))
    return last_n(recent, T.PICKUP, n).select(*T.RAW_COLUMNS, "date")


def pickup_days(raw: DataFrame, start: str = T.MONTH_START) -> DataFrame:
    """Distinct pickup days from ``start`` on, with trips per day."""
    recent = filter_since(raw, T.PICKUP, start)
    return recent.groupBy(F.to_date(F.col(T.PICKUP)).alias("day")).agg(F.count(F.lit(1)).alias("trips"))


def land_bronze(prepared: DataFrame) -> DataFrame:
    """Reshape a prepared feed as the loader stores it: lower-case names in the same
    order, integer codes as bigint, amounts as decimal-comma text, date as YYYY-MM-DD.
    NULL stays NULL; parsing the amount text gives the prepared amounts back exactly.
    """
    cols = []
    for name in T.RAW_COLUMNS:
        lower = name.lower()
        c = F.col(name)
        if lower in T.CODE_COLUMNS:
            c = c.cast("bigint")
        elif lower in T.BRONZE_AMOUNTS:
            c = to_decimal_comma(c)
        cols.append(c.alias(lower))
    cols.append(F.date_format(F.col("date"), "yyyy-MM-dd").alias("date"))
    cols.append(F.col("taxi").cast("string").alias("taxi"))
    return prepared.select(*cols)
