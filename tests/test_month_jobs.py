"""Landing whole months, redelivered days, pending trips, forecasts and clusters."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from medalstar.functions import is_readable_amount
from medalstar.plans import forecast, jobs, zones
from medalstar.plans import taxi as T
from medalstar.plans.bronze import replace_days, whole_month
from medalstar.plans.context import Run
from medalstar.plans.silver import build_dimensions, labelled_trips
from medalstar.sources.tables import TableStore, store_transform
from medalstar.streaming.bronze import pending_trips
from tests.bronze_rows import bronze, empty, row


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_month_to_gold_lands_every_raw_trip(spark, sf001):
    status = {r["table_name"]: r for r in jobs.month_to_gold(spark, sf001).collect()}
    assert len(status) == 10 and {(r["status"], r["outcome"]) for r in status.values()} == {("written", "success")}
    run = Run(spark, sf001)
    recent = run.table("yellow_tripdata").where(F.col(T.PICKUP) >= "2024-01-01").count()
    assert status["yellow"]["row_count"] == recent and status["green"]["row_count"] == run.table("green_tripdata").count()
    assert status["gold_general_kpi"]["row_count"] == status["silver_fact_table"]["row_count"]


def test_redelivered_days_are_replaced_whole(spark):
    on = lambda day, **more: row(tpep_pickup_datetime=dt.datetime(2024, 1, day, 9), date=f"2024-1-{day}", **more)
    undated = row(tpep_pickup_datetime=None, date=None)
    old = bronze(spark, [on(7), on(7), on(8), row(tpep_pickup_datetime=dt.datetime(2024, 1, 7, 9), date=None), undated])
    new = bronze(spark, [on(7, vendorid=2), on(7, vendorid=2), on(9)])
    once = replace_days(old, new)
    assert _rows(once) == _rows(bronze(spark, [on(8), undated, on(7, vendorid=2), on(7, vendorid=2), on(9)]))
    assert _rows(replace_days(once, new)) == _rows(once)
    assert _rows(replace_days(old, empty(spark))) == _rows(old)


def test_refolding_the_raw_files_changes_nothing(spark, odd):
    run = Run(spark, odd)
    new = whole_month(run.table("yellow_tripdata"), run.table("green_tripdata"))
    for name, rows in new.items():
        once = replace_days(run.table(name), rows)
        again = replace_days(once, rows)
        assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_pending_trips_until_a_rebuild(spark, sf001):
    run = Run(spark, sf001)
    known = [df.where(F.col("date") <= "2024-01-10") for df in (run.yellow, run.green)]
    store, dims = TableStore(spark, "pending_test"), build_dimensions(*known)
    pending = pending_trips(spark, sf001, store, dims)
    waiting = pending.count()
    later = jobs.fact_trips_cents(spark, sf001).join(run.dimensions().date, "date_id").where(F.col("full_date") > "2024-01-10").count()
    assert pending.where(F.array_contains("missing_dimensions", "date")).count() == later <= waiting
    assert pending_trips(spark, sf001, store, dims).count() == waiting
    assert pending_trips(spark, sf001, store, run.dimensions()).isEmpty()


def test_pending_trips_name_what_is_missing(spark):
    from medalstar.streaming.bronze import missing_dimensions

    dims = build_dimensions(bronze(spark, [row()]), empty(spark))
    trips = bronze(spark, [
        row(), row(pulocationid=9, dolocationid=9), row(taxi="BLUE", payment_type=4, passenger_count=6, date="2024-1-8"), row(vendorid=None, taxi="BLUE"),
    ])
    got = missing_dimensions(trips.withColumn("dataset", F.lit("yellow")), dims).select("missing_dimensions").collect()
    assert sorted(r[0] for r in got) == [["date", "taxi", "payment_type", "passenger_count"], ["location"]]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_last_week_and_the_mean(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = jobs.zone_demand_forecast(spark, path).toPandas()
    raw = [(r[0], r[1]) for name, p in (("yellow_tripdata", T.PICKUP), ("green_tripdata", "lpep_pickup_datetime"))
           for r in Run(spark, path).table(name).select("PULocationID", p).collect() if r[1] is not None]
    counts = {}
    for zone, at in raw:
        if dt.datetime(2024, 1, 1) <= at < dt.datetime(2024, 2, 1):
            counts[zone, at.replace(minute=0, second=0, microsecond=0)] = counts.get((zone, at.replace(minute=0, second=0, microsecond=0)), 0) + 1
    training = {}
    for (zone, at), n in counts.items():
        if at < forecast.FIRST_FORECAST:
            training[zone] = training.get(zone, 0) + n
    assert len(got) == len(training) * 168 == len(got.drop_duplicates(["location_id", "hour_start"]))
    keys = [(z, h.to_pydatetime()) for z, h in zip(got.location_id, got.hour_start)]
    actual = np.array([counts.get(k, 0) for k in keys])
    assert (actual == got.trips).all() and (got.predicted_trips >= 0).all()
    rmse = lambda predicted: np.sqrt(np.mean((actual - np.asarray(predicted)) ** 2))
    week_before = [counts.get((z, h - dt.timedelta(hours=168)), 0) for z, h in keys]
    assert rmse(got.predicted_trips) <= 0.9 * rmse(week_before)
    assert rmse(got.predicted_trips) <= rmse([training[z] / 576 for z, _ in keys])


def test_forecast_without_trips(spark):
    assert forecast.zone_demand_forecast(spark.createDataFrame([], "location_id int, pickup timestamp_ntz")).isEmpty()


def test_demand_clusters_are_settled_and_tight(spark, sf001):
    run = Run(spark, sf001)
    clusters = {r[0]: r[2] for r in jobs.zone_demand_clusters(spark, sf001).collect()}
    trips = run.fact().join(run.dimensions().date, "date_id").select("pickup_location_id", F.dayofweek("full_date"), F.hour("pickup_datetime")).collect()
    ids = sorted({r[0] for r in trips})
    assert sorted(clusters) == ids and set(clusters.values()) == set(range(5))
    profile = np.zeros((len(ids), 168))
    for zone, day, hour in trips:
        profile[ids.index(zone), (day - 1) * 24 + hour] += 1
    weight = profile.sum(axis=1)
    profile /= weight[:, None]
    label = np.array([clusters[i] for i in ids])
    centres = np.array([np.average(profile[label == c], axis=0, weights=weight[label == c]) for c in range(5)])
    distance = np.linalg.norm(profile[:, None] - centres[None], axis=2)
    assert (distance[np.arange(len(ids)), label] <= 1.01 * distance.min(axis=1)).all()
    overall = np.average(profile, axis=0, weights=weight)
    spread = (weight * ((profile - overall) ** 2).sum(axis=1)).sum()
    removed = spread - (weight * (distance[np.arange(len(ids)), label] ** 2)).sum()

    def random_start(seed):
        c = profile[np.random.default_rng(seed).choice(len(ids), 5, replace=False)]
        for _ in range(100):
            near = ((profile[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
            c = np.array([np.average(profile[near == k], axis=0, weights=weight[near == k]) if (near == k).any() else c[k] for k in range(5)])
        return spread - (weight * ((profile[:, None] - c[None]) ** 2).sum(axis=2).min(axis=1)).sum()

    assert removed >= 0.5 * max(random_start(s) for s in range(10))


def test_few_zones_are_clusters_of_their_own(spark):
    b = bronze(spark, [row(), row(pulocationid=9), row(pulocationid=10, tpep_pickup_datetime=dt.datetime(2024, 1, 7, 3))])
    got = {r[0]: r[2] for r in zones.zone_demand_clusters(labelled_trips(b, empty(spark))).collect()}
    assert got[50] == got[9] != got[10]


def test_stored_sql_replaces_the_table(spark):
    store = TableStore(spark, "stored_sql_test")
    for n in (3, 2):
        stored = store_transform(store, "SELECT id * 2 AS twice FROM {numbers}", "doubled", numbers=spark.range(n))
        assert _rows(stored) == _rows(store.read("doubled")) == [(2 * i,) for i in range(n)]


def test_amounts_that_read_as_numbers(spark):
    readable = ["5e-324", "\t1,5 ", "1.", ",5", "-0", "9" * 38, "0" * 50 + "1", "1E37", "0,001e40", "0e99"]
    unreadable = ["", ",", "1.234,5", "e5", "9" * 39, "1e38", "1e99999999999999999999", "1 2", "abc", "--1"]
    texts = spark.createDataFrame([(t,) for t in readable + unreadable], "t string")
    got = {r[0] for r in texts.where(is_readable_amount("t")).collect()}
    assert got == set(readable)
