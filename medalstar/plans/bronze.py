"""Bronze tables made from, and compared with, the raw trip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from medalstar.functions import parse_amount, to_day
from medalstar.operators.sets import union_all
from medalstar.operators.shaping import add_constants, all_present, filter_since
from medalstar.operators.star import small_side
from medalstar.plans import feeds
from medalstar.plans import taxi as T

CENTS = DecimalType(38, 2)


def whole_month(raw_yellow: DataFrame, raw_green: DataFrame, start: str = T.MONTH_START) -> dict[str, DataFrame]:
    """Both raw files as bronze tables: yellow pickups from ``start`` on, and all green ones."""
    yellow = add_constants(feeds.with_pickup_day(filter_since(raw_yellow, T.PICKUP, start)), {"taxi": T.YELLOW})
    return {"yellow": feeds.land_bronze(yellow), "green": feeds.land_bronze(feeds.prepare_green(raw_green))}


def with_day(rows: DataFrame) -> DataFrame:
    """Bronze rows with ``day``: their date text's day, or their pickup's without one."""
    return rows.withColumn("day", F.coalesce(to_day("date"), F.to_date(T.PICKUP)))


def replace_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bronze rows ``old`` with every pickup day that ``new`` covers replaced by its rows.

    An old row's day is its date text, or its pickup's day without one; rows of other days,
    or of none, stay.  Folding the same rows in again changes nothing.
    """
    days = new.select(F.to_date(T.PICKUP).alias("__day")).distinct()
    kept = with_day(old).join(small_side(days), F.col("day") == F.col("__day"), "left_anti")
    return kept.select(*T.BRONZE_COLUMNS).unionByName(new.select(*T.BRONZE_COLUMNS))


def reconcile(raw: dict[str, tuple[DataFrame, str]], bronze: dict[str, DataFrame]) -> DataFrame:
    """Trips and dollars per feed and pickup day in the raw files and the bronze tables.

    ``raw`` gives each feed's file and its pickup column.  Both sides are stacked and added
    up in one aggregation, so a day that only one side has needs no outer join.
    """
    def side(df: DataFrame, name: str, pickup: str, is_raw: bool, amount: Column) -> DataFrame:
        return df.select(F.lit(name).alias("dataset"), F.to_date(pickup).alias("day"), F.lit(is_raw).alias("raw"), amount.alias("amount"))

    sides = [side(df, name, pickup, True, F.col("total_amount").cast(CENTS)) for name, (df, pickup) in raw.items()]
    sides += [side(df, name, T.PICKUP, False, parse_amount("total_amount", 2)) for name, df in bronze.items()]

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("amount"))), F.lit(0)).cast(CENTS)

    from_raw = F.col("raw")
    days = union_all(sides).groupBy("dataset", "day").agg(
        F.count_if(from_raw).alias("raw_rows"), F.count_if(~from_raw).alias("bronze_rows"),
        total(from_raw).alias("raw_total"), total(~from_raw).alias("bronze_total"),
    )
    return days.select(
        "dataset", "day", "raw_rows", "bronze_rows", (F.col("bronze_rows") - F.col("raw_rows")).alias("row_difference"),
        "raw_total", "bronze_total", (F.col("bronze_total") - F.col("raw_total")).cast(CENTS).alias("total_difference"),
    )


def repaired(bronze: DataFrame) -> DataFrame:
    """Bronze rows with missing values filled in where the rest of the row gives them, and ``repaired_fields``.

    A missing date is the pickup's day.  If one of the eight amounts is missing and the total is
    not, it is what the other seven leave of the total, written with a decimal comma.
    """
    missing = F.lit(0)
    for name in T.FACT_AMOUNTS:
        missing = missing + F.col(name).isNull().cast("int")
    one_missing = (missing == 1) & F.col("total_amount").isNotNull()
    rest = parse_amount("total_amount", 2)
    for name in T.FACT_AMOUNTS:
        rest = rest - F.coalesce(parse_amount(name, 2), F.lit(0).cast(CENTS))
    text = F.when(one_missing, F.replace(rest.cast(CENTS).cast("string"), F.lit("."), F.lit(",")))
    fixes = {"date": F.when(F.col("date").isNull(), F.date_format(T.PICKUP, "yyyy-MM-dd"))}
    fixes |= {name: F.when(F.col(name).isNull(), F.col("__rest")) for name in T.FACT_AMOUNTS}
    named = F.array_compact(F.array(*[F.when(fix.isNotNull(), F.lit(name)) for name, fix in fixes.items()]))
    columns = [F.coalesce(name, fixes[name]).alias(name) if name in fixes else F.col(name) for name in T.BRONZE_COLUMNS]
    return bronze.withColumn("__rest", text).select(*columns, named.alias("repaired_fields"))


def recovered_trips(tables: dict[str, DataFrame]) -> DataFrame:
    """The incomplete rows of bronze tables that ``repaired`` completes."""
    parts = [repaired(df.where(~all_present(T.FACT_REQUIRED))).where(all_present(T.FACT_REQUIRED)).select(F.lit(name).alias("dataset"), "*") for name, df in tables.items()]
    return union_all(parts)
