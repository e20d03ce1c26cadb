"""Reports over complete trips and the bronze tables.

Each aggregation groups on a few low-cardinality keys, so Spark combines on the map
side and shuffles only partial sums.  Per-group rankings and running totals are
computed after the aggregation, on small grouped rows, never on trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from medalstar.functions import is_readable_amount, parse_amount, to_day
from medalstar.operators.sets import union_all
from medalstar.operators.shaping import all_present
from medalstar.operators.star import small_side
from medalstar.plans import taxi as T
from medalstar.session import checkpoint_root


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def _money_sum(col: str, scale: int = 0) -> Column:
    return F.sum(col).cast(DecimalType(38, scale)).alias(col)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) == 0, F.lit(None)).otherwise(F.col(num).cast("double") / F.col(den).cast("double"))


# --- from the gold KPI table ------------------------------------------------------

def daily_kpi_by_taxi(kpi: DataFrame) -> DataFrame:
    return kpi.groupBy("full_date", "taxi").agg(
        _trips(),
        _money_sum("fare_amount"),
        _money_sum("total_amount"),
        F.sum("trip_distance").alias("trip_distance"),
        _money_sum("congestion_surcharge"),
        _money_sum("improvement_surcharge"),
    )


def green_share_by_day(kpi: DataFrame) -> DataFrame:
    daily = kpi.groupBy("full_date").agg(_trips(), F.count_if(F.col("taxi") == T.GREEN).alias("green_trips"))
    return daily.select("full_date", "trips", "green_trips", _ratio("green_trips", "trips").alias("green_share"))


def cumulative_daily_revenue(daily: DataFrame) -> DataFrame:
    """Month-to-date totals per taxi type over the daily rows (one row per day and type)."""
    to_date = Window.partitionBy("taxi").orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "full_date",
        "taxi",
        "total_amount",
        F.sum("total_amount").over(to_date).cast(DecimalType(38, 0)).alias("cumulative_total"),
        F.sum("trips").over(to_date).cast("bigint").alias("cumulative_trips"),
    )


def day_over_day_trips(daily: DataFrame) -> DataFrame:
    by_day = Window.partitionBy("taxi").orderBy("full_date")
    previous = F.lag("trips").over(by_day)
    return daily.select("full_date", "taxi", "trips", previous.alias("previous_trips")).withColumn(
        "change", F.col("trips") - F.col("previous_trips")
    )


# --- from labelled trips ----------------------------------------------------------

def borough_trip_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy("borough", "taxi").agg(_trips(), _money_sum("total_amount"), F.sum("trip_distance").alias("trip_distance"))


def payment_mix(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi", "name").agg(_trips(), _money_sum("total_amount"), _money_sum("tip_amount"))


def hourly_demand(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi", "dayofweek", F.hour("pickup_datetime").cast("int").alias("hour")).agg(_trips())


def top_pickup_zones_per_day(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zones per day; ties go to the smaller zone id."""
    daily = trips.groupBy("full_date", "pickup_location_id").agg(_trips())
    order = Window.partitionBy("full_date").orderBy(F.desc("trips"), F.asc("pickup_location_id"))
    ranked = daily.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("full_date", "rank", "pickup_location_id", "trips")


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_location_id", "dropoff_location_id").agg(_trips(), F.sum("trip_distance").alias("trip_distance"))


def affluence_revenue(trips: DataFrame) -> DataFrame:
    return trips.groupBy("affluencerating", "taxi").agg(_trips(), _money_sum("total_amount"), _money_sum("tip_amount"))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy("taxi", "passenger_count").agg(_trips())
    per_taxi = F.sum("trips").over(Window.partitionBy("taxi"))
    return counts.select("taxi", "passenger_count", "trips", (F.col("trips") / per_taxi).cast("double").alias("share"))


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    sums = trips.groupBy("taxi", "name").agg(_trips(), _money_sum("fare_amount", 2), _money_sum("tip_amount", 2))
    return sums.withColumn("tip_rate", _ratio("tip_amount", "fare_amount"))


def airport_fee_share(trips: DataFrame) -> DataFrame:
    sums = trips.groupBy("full_date", "taxi").agg(_trips(), F.count_if(F.col("airport_fee") > 0).alias("airport_trips"))
    return sums.withColumn("share", _ratio("airport_trips", "trips"))


def vendor_daily_volume(trips: DataFrame) -> DataFrame:
    return trips.groupBy("vendor_id", "full_date").agg(_trips(), _money_sum("total_amount"))


def store_and_forward_rate(trips: DataFrame) -> DataFrame:
    sums = trips.groupBy("taxi", "vendor_id").agg(
        _trips(), F.count_if(F.col("store_and_fwd_flag") == "Y").alias("stored_trips")
    )
    return sums.withColumn("rate", _ratio("stored_trips", "trips"))


def trip_minutes(start: str, end: str) -> Column:
    """Minutes from ``start`` to ``end`` as a real number; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(60_000_000.0)


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    rows = trips.withColumn("duration", trip_minutes("pickup_datetime", "dropoff_datetime"))
    return rows.groupBy("full_date", "taxi").agg(
        _trips(),
        F.avg("duration").alias("avg_minutes"),
        F.min("duration").alias("min_minutes"),
        F.max("duration").alias("max_minutes"),
        F.count_if(F.col("duration") < 0).alias("negative_trips"),
    )


def negative_amount_trips(trips: DataFrame) -> DataFrame:
    refunds = trips.where((F.col("fare_amount") < 0) | (F.col("total_amount") < 0))
    return refunds.groupBy("full_date", "taxi").agg(
        F.count(F.lit(1)).alias("refund_trips"), F.sum("total_amount").cast(DecimalType(38, 2)).alias("refund_total")
    )


def zone_revenue_rank_by_borough(trips: DataFrame) -> DataFrame:
    zones = trips.groupBy("borough", "pickup_location_id").agg(_trips(), _money_sum("total_amount"))
    rank = F.dense_rank().over(Window.partitionBy("borough").orderBy(F.desc("total_amount")))
    return zones.select("borough", "pickup_location_id", "trips", "total_amount", rank.cast("int").alias("revenue_rank"))


# Distance bands in miles; upper bounds inclusive.
DISTANCE_BANDS = [(1, "0-1"), (2, "1-2"), (5, "2-5"), (10, "5-10"), (30, "10-30"), (100, "30-100")]


def distance_band(col: str = "trip_distance") -> Column:
    d = F.col(col)
    expr = F.when(d < 0, F.lit("<0")).when(d == 0, F.lit("0"))
    for upper, label in DISTANCE_BANDS:
        expr = expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit("100+"))


def distance_band_histogram(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi", distance_band().alias("band")).agg(_trips())


def approx_distinct_zones_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct pickup zones (relative error ``rsd``)."""
    zones = F.approx_count_distinct("pickup_location_id", rsd).cast("double")
    return trips.groupBy("full_date").agg(zones.alias("distinct_zones"))


def approx_fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of the fare per taxi type, rank error at most 1/accuracy."""
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.95], accuracy)
    return trips.groupBy("taxi").agg(q.alias("q")).select("taxi", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# --- from the bronze tables -------------------------------------------------------

def _bronze(yellow: DataFrame, green: DataFrame):
    return (("yellow", yellow), ("green", green))


def total_amount_discrepancy(yellow: DataFrame, green: DataFrame) -> DataFrame:
    parts = []
    for name, df in _bronze(yellow, green):
        checked = df.where(all_present(["total_amount", *T.FACT_AMOUNTS]))
        parsed = checked.select(
            parse_amount("total_amount", 2).alias("total"),
            sum(parse_amount(c, 2) for c in T.FACT_AMOUNTS).cast(DecimalType(38, 2)).alias("parts"),
        )
        parts.append(
            parsed.agg(
                F.count(F.lit(1)).alias("rows_checked"),
                F.count_if(F.col("total") != F.col("parts")).alias("mismatched_rows"),
                F.coalesce(F.sum(F.abs(F.col("total") - F.col("parts"))), F.lit(0)).cast(DecimalType(38, 2)).alias("abs_difference"),
            ).select(F.lit(name).alias("dataset"), "*")
        )
    return union_all(parts)


def invalid_trip_times(yellow: DataFrame, green: DataFrame) -> DataFrame:
    parts = []
    for name, df in _bronze(yellow, green):
        timed = df.where(F.col(T.PICKUP).isNotNull() & F.col(T.DROPOFF).isNotNull())
        pickup, dropoff = F.col(T.PICKUP), F.col(T.DROPOFF)
        day = to_day(F.col("date"))
        parts.append(
            timed.agg(
                F.count(F.lit(1)).alias("checked_rows"),
                F.count_if(dropoff < pickup).alias("before_pickup"),
                F.count_if(dropoff == pickup).alias("zero_length"),
                F.count_if(dropoff > pickup + F.expr("INTERVAL 24 HOURS")).alias("over_a_day"),
                F.count_if(day.isNotNull() & (day != F.to_date(pickup))).alias("date_mismatch"),
            ).select(F.lit(name).alias("dataset"), "*")
        )
    return union_all(parts)


def duplicate_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Rows appearing at least twice in one bronze table, with their number of copies.

    A first pass counts row hashes; only rows whose hash repeats are then compared in full.
    Few as they usually are, the hashes go to every task, so no other row is shuffled.
    """
    checkpoint_root(yellow.sparkSession)
    parts = []
    for name, df in _bronze(yellow, green):
        row_hash = F.xxhash64(*T.BRONZE_COLUMNS).alias("__hash")
        repeated = df.select(row_hash).groupBy("__hash").count().where("count > 1").select("__hash").checkpoint()
        likely = df.select("*", row_hash).join(small_side(repeated), "__hash", "left_semi")
        copies = likely.groupBy(*T.BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        parts.append(copies.select(F.lit(name).alias("dataset"), *T.BRONZE_COLUMNS, "copies"))
    return union_all(parts)


def unparseable_amounts(yellow: DataFrame, green: DataFrame) -> DataFrame:
    parts = []
    for name, df in _bronze(yellow, green):
        flagged = F.array(
            *[
                F.when(F.col(c).isNotNull() & ~is_readable_amount(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")))
                for c in T.BRONZE_AMOUNTS
            ]
        )
        bad = df.select(F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("bad")).select("bad.*")
        parts.append(bad.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "*"))
    return union_all(parts)


def fact_row_loss(yellow: DataFrame, green: DataFrame) -> DataFrame:
    parts = []
    for name, df in _bronze(yellow, green):
        aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(~all_present(T.FACT_REQUIRED)).alias("any_missing")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in T.FACT_REQUIRED]
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("dropped_rows")) for c in T.FACT_REQUIRED],
            F.struct(F.lit("*").alias("column_name"), F.col("any_missing").alias("dropped_rows")),
        )
        parts.append(df.agg(*aggs).select(F.lit(name).alias("dataset"), F.inline(pairs), "total_rows"))
    return union_all(parts)


# Documented code domains of the bronze tables.
VALID_CODES = [
    ("payment_type", [0, 1, 2, 3, 4, 5, 6]),
    ("store_and_fwd_flag", ["Y", "N"]),
    ("taxi", ["YELLOW", "GREEN"]),
    ("ratecodeid", [1, 2, 3, 4, 5, 6, 99]),
]


def _percent_of_rows(count_col: str) -> Column:
    return F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col(count_col) * 100.0 / F.col("rows"))


def valid_values_profile(yellow: DataFrame, green: DataFrame) -> DataFrame:
    parts = []
    for name, df in _bronze(yellow, green):
        aggs = [F.count(F.lit(1)).alias("rows")]
        for col, values in VALID_CODES:
            c = F.col(col)
            aggs.append(F.count_if(c.isNotNull() & ~c.isin(values)).alias(f"i_{col}"))
            aggs.append(F.count_if(c.isNull()).alias(f"m_{col}"))
        pairs = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    _percent_of_rows(f"i_{col}").alias("invalid_percent"),
                    _percent_of_rows(f"m_{col}").alias("missing_percent"),
                )
                for col, _ in VALID_CODES
            ]
        )
        parts.append(df.agg(*aggs).select(F.lit(name).alias("dataset"), F.inline(pairs)))
    return union_all(parts)


def out_of_month_pickups(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Pickups outside January 2024 per table and day: ``{name: (table, pickup column)}``."""
    parts = []
    for name, (df, pickup) in tables.items():
        p = F.col(pickup)
        outside = df.where(p.isNotNull() & ((p < F.lit(T.MONTH_START).cast("timestamp_ntz")) | (p >= F.lit(T.MONTH_END).cast("timestamp_ntz"))))
        parts.append(outside.groupBy(F.to_date(p).alias("day")).agg(_trips()).select(F.lit(name).alias("table_name"), "day", "trips"))
    return union_all(parts)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per table, pickup day (from the date text) and missing-field set.

    Shows whether losses come from one loading day or one column group; the date text
    itself may be the missing field, which gives day NULL.
    """
    return quarantine.groupBy("dataset", to_day(F.col("date"), strict=False).alias("day"), "missing_fields").agg(
        F.count(F.lit(1)).alias("rows")
    )


# How an amount text is written, in the order the forms are tested.
AMOUNT_TEXT_FORMS = [
    ("scientific", r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)[eE][+-]?[0-9]+$"),
    ("whole", r"^[+-]?[0-9]+$"),
    ("comma", r"^[+-]?[0-9]+,[0-9]{1,2}$"),
    ("point", r"^[+-]?[0-9]+\.[0-9]{1,2}$"),
    ("long_fraction", r"^[+-]?[0-9]+[,.][0-9]{3,}$"),
]


def amount_text_form(col: str) -> Column:
    c = F.col(col)
    expr = None
    for label, pattern in AMOUNT_TEXT_FORMS:
        expr = F.when(c.rlike(pattern), F.lit(label)) if expr is None else expr.when(c.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit("other"))


def amount_text_forms(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Non-null amount texts per bronze table, column and written form."""
    parts = []
    for name, df in _bronze(yellow, green):
        pairs = F.array(
            *[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), amount_text_form(c).alias("text_form"))) for c in T.BRONZE_AMOUNTS]
        )
        forms = df.select(F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("f")).select("f.*")
        parts.append(forms.groupBy("column_name", "text_form").agg(_trips().alias("rows")).select(F.lit(name).alias("dataset"), "*"))
    return union_all(parts)
