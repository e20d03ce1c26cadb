"""Hourly pickup demand per zone, forecast from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalstar.plans.zones import hour_of_week

FIRST_HOUR = dt.datetime(2024, 1, 1)
FIRST_FORECAST = dt.datetime(2024, 1, 25)
FORECAST_HOURS = 168
# How far sparse counts are drawn to what is common: a zone's own hours of the week weigh as
# much as all zones' rhythm once it has this many of them, and that rhythm counts as much as
# a flat week once it rests on this many trips.
OWN_HOURS, RHYTHM_TRIPS = 100.0, 100.0


def moment(at: dt.datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def zone_demand_forecast(pickups: DataFrame, start: dt.datetime = FIRST_HOUR, split: dt.datetime = FIRST_FORECAST, hours: int = FORECAST_HOURS) -> DataFrame:
    """Actual and predicted pickups of the ``hours`` after ``split``, per zone seen before it.

    ``pickups`` has ``location_id`` and ``pickup``.  A zone's forecast is its mean hourly
    demand, times the weekly rhythm of all zones together, corrected by the zone's own
    demand in that hour of the week.  The trips are counted once by zone and hour; all
    that follows works on these counts, whose number does not grow with the trips.
    """
    training_hours = int((split - start).total_seconds()) // 3600
    hour = F.date_trunc("hour", "pickup").cast("timestamp_ntz").alias("hour_start")
    end = split + dt.timedelta(hours=hours)
    inside = (F.col("pickup") >= moment(start)) & (F.col("pickup") < moment(end))
    demand = pickups.where(inside & F.col("location_id").isNotNull()).groupBy("location_id", hour).agg(F.count(F.lit(1)).alias("trips"))
    trained = demand.where(F.col("hour_start") < moment(split))

    def clock(first: dt.datetime, n: int) -> DataFrame:
        offset = F.make_dt_interval(hours=F.col("id").cast("int"))
        every = pickups.sparkSession.range(n).select((moment(first) + offset).alias("hour_start"))
        return every.withColumn("how", hour_of_week("hour_start"))

    zones = trained.groupBy("location_id").agg((F.sum("trips") / training_hours).alias("mean"))
    own = trained.groupBy("location_id", hour_of_week("hour_start").alias("how")).agg(F.sum("trips").alias("own"))
    # Hours of the week, how often training has each, and demand there against a flat week.
    seen = clock(start, training_hours).groupBy("how").agg(F.count(F.lit(1)).alias("times"))
    common = own.groupBy("how").agg(F.sum("own").alias("all"))
    flat = zones.agg(F.coalesce(F.sum("mean"), F.lit(0.0)).alias("flat"))
    rhythm = seen.join(common, "how", "left").crossJoin(F.broadcast(flat)).select(
        "how", "times",
        ((F.coalesce("all", F.lit(0)) + RHYTHM_TRIPS) / (F.col("times") * F.col("flat") + RHYTHM_TRIPS)).alias("factor"),
    )
    ahead = clock(split, hours).join(F.broadcast(rhythm), "how", "left")
    grid = zones.crossJoin(F.broadcast(ahead)).join(own, ["location_id", "how"], "left").join(demand, ["location_id", "hour_start"], "left")
    times = F.coalesce("times", F.lit(0))
    usual = F.col("mean") * F.coalesce("factor", F.lit(1.0))
    return grid.select(
        F.col("location_id").cast("bigint").alias("location_id"), "hour_start", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        ((F.coalesce("own", F.lit(0)) + OWN_HOURS * usual) / (times + OWN_HOURS)).alias("predicted_trips"),
    )
