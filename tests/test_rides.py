"""Reports on single rides against plain versions, on rides made up for the tests."""

import datetime as dt
import itertools
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from medalstar.plans import jobs, rides, silver
from medalstar.plans import taxi as T
from medalstar.plans.context import Run
from medalstar.plans.reports import amount_text_form

START = dt.datetime(2024, 1, 1)
GREEN_NAMES = {new: old for old, new in T.GREEN_TIMESTAMPS.items()}


def files(spark, trips):
    """Yellow and green files of ``(pickup, minutes, fields)``, dealt in turn."""
    def file(chosen):
        rows = [{"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + dt.timedelta(minutes=length), "fare_amount": 10.0, "PULocationID": 1,
                 "DOLocationID": 2, "passenger_count": 1.0, **more} for at, length, more in chosen]
        return spark.createDataFrame([tuple(row.get(f.name) for f in T.RAW_YELLOW_SCHEMA) for row in rows], T.RAW_YELLOW_SCHEMA)

    return file(trips[::2]), file(trips[1::2]).withColumnsRenamed(GREEN_NAMES)


def most_pairs(times):
    """The most pairs at most five minutes apart, by trying every partner of the first trip."""
    if len(times) < 2:
        return 0
    first, *rest = times
    tries = [1 + most_pairs(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if abs(t - first) <= dt.timedelta(minutes=5)]
    return max([most_pairs(rest), *tries])


def test_most_pairs_are_found(spark):
    pick, trips = random.Random(4), []
    for zone in range(40):
        times = [START + dt.timedelta(seconds=pick.randrange(0, 2400, 20)) for _ in range(pick.randrange(1, 9))]
        trips += [(t, 9 + k, {"PULocationID": zone, "passenger_count": 1.0 + k % 2}) for k, t in enumerate(times)]
    trips += [(START, 5, {"PULocationID": 99, "passenger_count": n}) for n in (None, 3.0)]
    pick.shuffle(trips)
    got = {r["pickup_location_id"]: (r["trips"], r["shared_pairs"]) for r in rides.shared_ride_potential(*files(spark, trips)).collect()}
    zones = {zone: [t for t, _, more in trips if more["PULocationID"] == zone] for zone in range(40)}
    assert got == {zone: (len(times), most_pairs(times)) for zone, times in zones.items()}


def test_hours_within_a_long_trip_are_reported(spark):
    trips = [(START + dt.timedelta(minutes=50), 60 * 30, {}), (START, 1, {}), (START + dt.timedelta(minutes=50), 10, {}), (START, 0, {})]
    got = {(r["taxi"], r["hour_start"]): (r["busy_hours"], r["peak_trips"]) for r in rides.trips_under_way(*files(spark, trips)).collect()}
    yellow = {hour: got.pop(("YELLOW", START + dt.timedelta(hours=hour))) for hour in range(31)}
    assert yellow[0] == (pytest.approx(20 / 60), 2) and yellow[30] == (pytest.approx(50 / 60), 1)
    assert all(yellow[hour] == (1.0, 1) for hour in range(1, 30))
    assert got == {("GREEN", START): (pytest.approx(1 / 60), 1)}


def test_the_fact_is_stored_in_pickup_order(spark, sf001):
    stored = jobs.fact_in_pickup_order(spark, sf001)
    rows = stored.select("trip_number", "pickup_datetime").orderBy("trip_number").collect()
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a[1] <= b[1] for a, b in itertools.pairwise(rows))
    folder = os.path.join(tempfile.mkdtemp(), "ordered")
    silver.fact_in_pickup_order(jobs.fact_trips(spark, sf001)).write.option("maxRecordsPerFile", 200).parquet(folder)
    one_day = spark.read.parquet(folder).where("pickup_date = DATE '2024-01-09'")
    kept = len(one_day.collect())
    scanned = one_day._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    assert 0 < kept <= scanned <= kept + 400 < len(rows) / 2


def test_recovered_trips_join_the_fact(spark, sf001):
    recovered = jobs.repair_incomplete_trips(spark, sf001).count()
    run = Run(spark, sf001)
    complete = run.fact().count()
    assert recovered > 0 and run.store.read(T.FACT_TABLE).count() == complete + recovered


def test_only_numbers_have_an_exponent(spark):
    texts = spark.createDataFrame([("free",), ("n/e",), ("1e5",), ("-2,5E-3",), ("e",)], "t string")
    assert [r[0] for r in texts.select(amount_text_form("t")).collect()] == ["other", "other", "scientific", "scientific", "other"]
