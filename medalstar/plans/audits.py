"""Audits of what has been delivered and stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalstar.functions import parse_amount
from medalstar.operators.profiling import value_counts
from medalstar.operators.sets import union_all
from medalstar.operators.shaping import all_present
from medalstar.plans import taxi as T

# Each column of the fact that refers to a dimension, and the dimension's key.
REFERENCES = [
    ("date_id", T.DIM_DATE, "date_id"),
    ("taxi_id", T.DIM_TAXI, "taxi_id"),
    ("pickup_location_id", T.DIM_LOCATION, "locationid"),
    ("dropoff_location_id", T.DIM_LOCATION, "locationid"),
    ("payment_type", T.DIM_PAYMENT_TYPE, "payment_type"),
    ("passenger_count_id", T.DIM_PASSENGER_COUNT, "passenger_count_id"),
]
STAR_AUDIT_SCHEMA = "column_name string, dimension string, fact_rows bigint, orphan_rows bigint, repeated_keys bigint, unused_rows bigint"


def star_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """References of the stored fact held against their dimensions, one row for each.

    One scan counts the fact's rows per value of all six columns.  Only these counts are joined
    with the dimensions, so the cost of the joins goes with the keys, not with the trips.
    """
    used = value_counts(tables[T.FACT_TABLE], [(column, column) for column, _, _ in REFERENCES]).where("column_name IS NOT NULL")
    keys = union_all([
        tables[dimension].select(F.lit(column).alias("in_column"), F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("key"))
        for column, dimension, key in REFERENCES
    ])
    keys = keys.groupBy("in_column", "dimension", "key").agg(F.count("*").alias("copies"))
    matched = used.join(keys, (F.col("column_name") == F.col("in_column")) & (F.col("value") == F.col("key")), "full")
    found = matched.groupBy(F.coalesce("column_name", "in_column").alias("column_name")).agg(
        F.sum("rows").alias("fact_rows"),
        F.sum(F.when(F.col("copies").isNull(), F.col("rows"))).alias("orphan_rows"),
        F.count_if((F.col("copies") > 1) & F.col("key").isNotNull()).alias("repeated_keys"),
        F.sum(F.when(F.col("rows").isNull(), F.col("copies"))).alias("unused_rows"),
    )
    every = found.sparkSession.createDataFrame([(column, dimension) for column, dimension, _ in REFERENCES], "column_name string, dimension string")
    counts = ["fact_rows", "orphan_rows", "repeated_keys", "unused_rows"]
    return every.join(found, "column_name", "left").select("column_name", "dimension", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


# How far from the median a day may lie, in spreads; 1.4826 makes a spread a standard deviation in normal data.
UNUSUAL = 3.5 * 1.4826


def feed_day_anomalies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each bronze feed's volume, mean bill and completeness per pickup day, and whether they are unusual.

    A day is unusual when it lies further from the median of all days than ``UNUSUAL`` times the
    median distance.  Days of the month without rows count, with 0 trips.
    """
    amount = parse_amount("total_amount", 2)
    parts = []
    for name, df in tables.items():
        days = df.where(F.col(T.PICKUP).isNotNull()).groupBy(F.to_date(T.PICKUP).alias("day")).agg(
            F.count("*").alias("trips"), (F.sum(amount).cast("double") / F.count("total_amount")).alias("mean_total"),
            (F.count_if(~all_present(T.FACT_REQUIRED)) * 100.0 / F.count("*")).alias("incomplete_percent"),
        )
        parts.append(days.select(F.lit(name).alias("dataset"), "*"))
    found = union_all(parts)
    spark = found.sparkSession
    first, last = (F.lit(day).cast("date") for day in (T.MONTH_START[:10], T.MONTH_END[:10]))
    month = spark.createDataFrame([(name,) for name in tables], "dataset string").select("dataset", F.explode(F.sequence(first, F.date_sub(last, 1))).alias("day"))
    days = month.join(found, ["dataset", "day"], "full").withColumn("trips", F.coalesce("trips", F.lit(0)))
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ("trips", "mean_total", "incomplete_percent")]
    values = days.select("dataset", "day", F.inline(F.array(*pairs))).where("value IS NOT NULL")
    whole = Window.partitionBy("dataset", "measure")
    usual = values.withColumn("usual", F.percentile("value", F.lit(0.5)).over(whole)).withColumn("distance", F.abs(F.col("value") - F.col("usual")))
    spread = usual.withColumn("spread", F.percentile("distance", F.lit(0.5)).over(whole))
    return spread.select("dataset", "day", "measure", "value", "usual", "spread", (F.col("distance") > UNUSUAL * F.col("spread")).alias("unusual"))
