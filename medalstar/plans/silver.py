"""Silver layer: five dimensions and the trip fact table, built from the bronze tables.

Dimensions are distinct values of both bronze tables.  Three carry surrogate keys
numbered 1..n in ascending order (renumbered on every build, so the fact must be built
with the dimensions of the same run); payment type and location use their codes.

The fact is a map-only plan: each bronze table's amounts are parsed before the union,
incomplete rows are dropped, and the three surrogate keys are looked up in broadcast
dimensions whose size is checked first.  Location and payment codes need no lookup:
dimensions built from the same tables hold every non-null code, so an inner join with
them could not drop a complete row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.functions import (
    band_ranges,
    band_with_overrides,
    date_parts,
    map_codes,
    parse_amount,
    sum_components,
    to_day,
    weekday_name,
)
from medalstar.operators.numbering import number_rows
from medalstar.operators.ordering import sort_rows
from medalstar.operators.profiling import distinct_values, value_counts
from medalstar.operators.sets import union_all, union_distinct, value_domain
from medalstar.operators.shaping import all_present, filter_complete
from medalstar.operators.star import DEFAULT_BROADCAST_ROWS, lookup_required, surrogate_key
from medalstar.plans import taxi as T
from medalstar.session import checkpoint_root
from medalstar.sources.tables import Release, TableStore


def _column(name: str, cast: str | None = None):
    c = F.col(name)
    return c.cast(cast) if cast else c


def dim_passenger_count(*tables: DataFrame) -> DataFrame:
    """Distinct non-null passenger counts (0 kept), keyed 1..n ascending."""
    values = union_distinct([df.select(_column("passenger_count", "bigint").alias("passenger_count")) for df in tables])
    return surrogate_key(filter_complete(values, ["passenger_count"]), "passenger_count", "passenger_count_id")


def dim_taxi(*tables: DataFrame) -> DataFrame:
    """Distinct taxi tags compared exactly, NULL kept; keyed 1..n ascending, NULL last."""
    values = union_distinct([df.select(_column("taxi", "string").alias("taxi")) for df in tables])
    return surrogate_key(values, "taxi", "taxi_id")


def dim_date(*tables: DataFrame, keep_null: bool = False) -> DataFrame:
    """Distinct pickup days read from the date text, with month, day and weekday name.

    Each text is read as a calendar day before the distinct, so ``2024-1-7`` and
    ``2024-01-07`` give one row; invalid text fails the job.  With ``keep_null`` a NULL
    date adds one row with NULL attributes and the last key.
    """
    days = union_distinct([df.select(to_day(F.col("date")).alias("full_date")) for df in tables])
    keyed = surrogate_key(days if keep_null else filter_complete(days, ["full_date"]), "full_date", "date_id")
    month, day = date_parts("full_date")
    return keyed.select(
        "date_id", "full_date", month.alias("month"), day.alias("day"), weekday_name("full_date").alias("dayofweek")
    )


def dim_payment_type(*tables: DataFrame) -> DataFrame:
    """Distinct non-null payment codes with their labels; the code is the key."""
    codes = union_distinct([df.select(_column("payment_type", "bigint").alias("payment_type")) for df in tables])
    return filter_complete(codes, ["payment_type"]).select("payment_type", map_codes("payment_type", T.PAYMENT_LABELS, T.PAYMENT_DEFAULT).alias("name"))


def location_labels(locationid: str = "locationid") -> list:
    """The four range-based labels of a zone id."""
    return [
        band_ranges(locationid, T.ZONE_NAMES, T.ZONE_DEFAULT).alias("zonename"),
        band_ranges(locationid, T.BOROUGHS, T.BOROUGH_DEFAULT).alias("borough"),
        band_with_overrides(locationid, T.SERVICE_ZONE_OVERRIDES, T.SERVICE_ZONES, T.SERVICE_ZONE_DEFAULT).alias("servicezone"),
        band_ranges(locationid, T.AFFLUENCE, T.AFFLUENCE_DEFAULT).alias("affluencerating"),
    ]


def dim_location(yellow: DataFrame, green: DataFrame, keep_null: bool = False) -> DataFrame:
    """Distinct pickup and drop-off zone ids of both tables with four labels.

    With ``keep_null`` a NULL id in any of the four columns adds one row with NULL
    ``locationid`` and the default labels.
    """
    tables = [df.select(_column("pulocationid", "bigint").alias("pu"), _column("dolocationid", "bigint").alias("do")) for df in (yellow, green)]
    return _labelled_locations(value_domain(tables, ["pu", "do"], "locationid", keep_null=keep_null))


def _labelled_locations(ids: DataFrame) -> DataFrame:
    return ids.select("locationid", *location_labels("locationid"))


@dataclass(frozen=True)
class Dimensions:
    """The five silver dimensions of one build."""

    passenger_count: DataFrame
    taxi: DataFrame
    date: DataFrame
    payment_type: DataFrame
    location: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            T.DIM_PASSENGER_COUNT: self.passenger_count,
            T.DIM_TAXI: self.taxi,
            T.DIM_DATE: self.date,
            T.DIM_PAYMENT_TYPE: self.payment_type,
            T.DIM_LOCATION: self.location,
        }


# What the dimensions hold: the name of each set of values, and the bronze columns they come from.
DIMENSION_VALUES = [
    ("date", "date"),
    ("taxi", "taxi"),
    ("passenger_count", "CAST(passenger_count AS BIGINT)"),
    ("payment_type", "CAST(payment_type AS BIGINT)"),
    ("locationid", "CAST(pulocationid AS BIGINT)"),
    ("locationid", "CAST(dolocationid AS BIGINT)"),
]


def bronze_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Value counts of bronze tables, as ``(dataset, column_name, value, rows)``, in one scan of each.

    They hold all that the bronze checks and the dimensions need.  Their size goes with the
    number of different values, not of rows.
    """
    parts = [value_counts(df, DIMENSION_VALUES, T.BRONZE_REQUIRED).select(F.lit(name).alias("dataset"), "*") for name, df in tables.items()]
    return union_all(parts)


def dimensions_of(counts: DataFrame, keep_null_date: bool = False, keep_null_location: bool = False) -> Dimensions:
    """The five dimensions of the bronze tables that were counted; store ``counts`` first, as each reads them."""
    return Dimensions(
        passenger_count=dim_passenger_count(distinct_values(counts, "passenger_count", "bigint")),
        taxi=dim_taxi(distinct_values(counts, "taxi")),
        date=dim_date(distinct_values(counts, "date"), keep_null=keep_null_date),
        payment_type=dim_payment_type(distinct_values(counts, "payment_type", "bigint")),
        location=_labelled_locations(distinct_values(counts, "locationid", "bigint", keep_null=keep_null_location)),
    )


def build_dimensions(yellow: DataFrame, green: DataFrame, keep_null_date: bool = False, keep_null_location: bool = False) -> Dimensions:
    """The five dimensions of the bronze tables, from one scan of each."""
    checkpoint_root(yellow.sparkSession)
    parts = [value_counts(df, DIMENSION_VALUES) for df in (yellow, green)]
    return dimensions_of(union_all(parts).checkpoint(), keep_null_date, keep_null_location)


def store_dimensions(store: TableStore | Release, dims: Dimensions) -> Dimensions:
    """Write the five dimensions, each in ascending order of its key, and return the stored tables."""
    written = store.write_all({name: sort_rows(dim, dim.columns[:1]) for name, dim in dims.tables().items()})
    return Dimensions(
        passenger_count=written[T.DIM_PASSENGER_COUNT],
        taxi=written[T.DIM_TAXI],
        date=written[T.DIM_DATE],
        payment_type=written[T.DIM_PAYMENT_TYPE],
        location=written[T.DIM_LOCATION],
    )


def conformed_trips(df: DataFrame, scale: int) -> DataFrame:
    """One bronze table with typed codes and parsed amounts, parsed before any union."""
    return df.select(
        _column("vendorid", "bigint").alias("vendorid"),
        _column("ratecodeid", "bigint").alias("ratecodeid"),
        _column("store_and_fwd_flag", "string").alias("store_and_fwd_flag"),
        _column("date", "string").alias("date"),
        _column("taxi", "string").alias("taxi"),
        _column("pulocationid", "bigint").alias("pulocationid"),
        _column("dolocationid", "bigint").alias("dolocationid"),
        _column("payment_type", "bigint").alias("payment_type"),
        _column("passenger_count", "bigint").alias("passenger_count"),
        _column("trip_distance", "double").alias("trip_distance"),
        _column(T.PICKUP).alias(T.PICKUP),
        _column(T.DROPOFF).alias(T.DROPOFF),
        *[parse_amount(F.col(c), scale).alias(c) for c in T.FACT_AMOUNTS],
    )


def complete_trips(yellow: DataFrame, green: DataFrame, scale: int = 0) -> DataFrame:
    """Bronze rows of both tables (repeats kept) with all 20 required fields present.

    Rows are kept on their raw values, before parsing: a parsed amount or day is NULL
    exactly when its text is, so the filter reaches the Parquet scan and each text is
    parsed once, only for kept rows.
    """
    parts = [conformed_trips(df.where(all_present(T.FACT_REQUIRED)), scale) for df in (yellow, green)]
    return union_all(parts)


def fact_columns(scale: int, date: str = "date_id", taxi: str = "taxi_id", passenger_count: str = "passenger_count_id") -> list:
    """The fact's columns, taken from conformed trips that carry the three named columns."""
    return [
        F.col("vendorid").alias("vendor_id"),
        F.col("ratecodeid").alias("ratecode_id"),
        "store_and_fwd_flag",
        date,
        taxi,
        F.col("pulocationid").alias("pickup_location_id"),
        F.col("dolocationid").alias("dropoff_location_id"),
        "payment_type",
        passenger_count,
        "trip_distance",
        F.col(T.PICKUP).alias("pickup_datetime"),
        F.col(T.DROPOFF).alias("dropoff_datetime"),
        *T.FACT_AMOUNTS,
        sum_components(T.FACT_AMOUNTS, scale).alias("total_amount"),
    ]


def fact_trips(
    yellow: DataFrame,
    green: DataFrame,
    dims: Dimensions,
    scale: int = 0,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The trip fact: complete trips with dimension keys and a recomputed total.

    Amounts are read to ``scale`` digits (0: whole units, rounding halves away from
    zero, before they are added; 2: cents).  ``total_amount`` is the sum of the eight
    parsed parts; the source total is ignored.  Repeated trips stay repeated.
    """
    trips = complete_trips(yellow, green, scale).withColumn("__day", to_day(F.col("date")))
    keyed = lookup_required(
        trips,
        [
            (dims.date, {"__day": "full_date"}, {"date_id": "date_id"}),
            (dims.taxi, {"taxi": "taxi"}, {"taxi_id": "taxi_id"}),
            (dims.passenger_count, {"passenger_count": "passenger_count"}, {"passenger_count_id": "passenger_count_id"}),
        ],
        max_broadcast_rows,
    )
    return keyed.select(*fact_columns(scale))


def labelled_trips(yellow: DataFrame, green: DataFrame, scale: int = 0) -> DataFrame:
    """The trips of the fact with what its keys stand for: day, taxi type, passengers and labels.

    These are the rows that joining the fact with its dimensions gives, as the dimensions
    hold every value of the same tables.  Reports read them in one scan of each table, with
    no dimension built and no join.
    """
    trips = complete_trips(yellow, green, scale).withColumn("full_date", to_day(F.col("date")))
    _, borough, _, affluence = location_labels("pickup_location_id")
    return trips.select(*fact_columns(scale, "full_date", "taxi", "passenger_count")).select(
        "*",
        weekday_name("full_date").alias("dayofweek"),
        map_codes("payment_type", T.PAYMENT_LABELS, T.PAYMENT_DEFAULT).alias("name"),
        borough,
        affluence,
    )


def fact_in_pickup_order(fact: DataFrame) -> DataFrame:
    """The fact sorted by pickup time, with a ``trip_number`` in that order and the ``pickup_date``.

    Stored like this, each file holds a stretch of time, so a report that filters on
    ``pickup_date`` skips the files and row groups of other days.  The date is there because
    Spark does not hold Parquet statistics against times without a zone.  Trips picked up at
    the same moment follow each other by their other columns' values.
    """
    ties = [c for c in fact.columns if c != "pickup_datetime"]
    numbered = number_rows(fact, ["pickup_datetime", *ties], "trip_number", in_order=True)
    return numbered.withColumn("pickup_date", F.to_date("pickup_datetime"))


def missing_fields(cols: list[str] = T.FACT_REQUIRED):
    """The NULL fields of a row among ``cols``, in that order, as an array."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.filter(flags, lambda x: x.isNotNull())


def fact_quarantine(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Bronze rows the fact drops, copied unchanged, with their missing fields named."""
    parts = []
    for name, df in (("yellow", yellow), ("green", green)):
        incomplete = df.where(~all_present(T.FACT_REQUIRED))
        parts.append(
            incomplete.select(F.lit(name).alias("dataset"), *T.BRONZE_COLUMNS, missing_fields().alias("missing_fields"))
        )
    return union_all(parts)
