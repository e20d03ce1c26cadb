"""Calendar days of timestamps and of date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from medalstar.functions._util import as_column


def to_day(col: Column | str, strict: bool = True) -> Column:
    """The calendar day of a timestamp, a date, or date text.

    Text is year, month and day and nothing else, padded or not (``2024-01-07`` and
    ``2024-1-7`` are the same day).  With
    ``strict`` a non-null text that is not a valid day raises; otherwise it gives NULL.
    """
    c = as_column(col)
    whole = (F.typeof(c) != "string") | c.cast(StringType()).rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    day = F.when(whole, c.try_cast(DateType()))
    if not strict:
        return day
    return F.when(
        c.isNotNull() & day.isNull(),
        F.raise_error(F.concat(F.lit("not a calendar day: '"), c.cast(StringType()), F.lit("'"))),
    ).otherwise(day)


def date_parts(col: Column | str) -> tuple[Column, Column]:
    """Month (1..12) and day of month (1..31) of a date, as bigint."""
    c = as_column(col)
    return F.month(c).cast("bigint"), F.dayofmonth(c).cast("bigint")


def weekday_name(col: Column | str) -> Column:
    """Full English day name, 'Sunday' to 'Saturday'."""
    return F.date_format(as_column(col), "EEEE")
