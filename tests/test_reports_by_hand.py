"""Reports over a handful of trips, with figures worked out by hand.

The trips are made up for the tests.  They hold a refund, a tie between two zones, a day on
which no cab of one kind drove, a payment kind without fares, and a trip that ends before it
starts.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from medalstar.plans import reports
from medalstar.plans.silver import build_dimensions, fact_trips, labelled_trips
from tests.bronze_rows import bronze, row


def at(day, hour=10, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def trip(day, fare, pickup=50, minutes=15, **more):
    parts = dict.fromkeys(("extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge"), "0")
    times = {"tpep_pickup_datetime": at(day), "tpep_dropoff_datetime": at(day) + dt.timedelta(minutes=minutes)}
    return row(**parts | {"date": f"2024-01-{day:02}", "fare_amount": fare, "tip_amount": "0", "pulocationid": pickup} | times | more)


YELLOW = [
    trip(7, "10", tip_amount="2,50", trip_distance=1.0),
    trip(7, "20", pickup=60, minutes=-5, trip_distance=0.0, airport_fee="1,75"),
    trip(7, "-10", minutes=20, trip_distance=1.5, payment_type=4),
    trip(7, "8", pickup=60, trip_distance=150.0, store_and_fwd_flag="Y", vendorid=2, passenger_count=3),
    trip(9, "0", pickup=120, trip_distance=30.0, payment_type=3, tip_amount="1"),
    trip(9, "99", fare_amount=None),
]
GREEN = [trip(7, "5", pickup=210, taxi="GREEN", trip_distance=2.0), trip(8, "6", pickup=210, taxi="GREEN", trip_distance=5.1)]
DAY7, DAY8, DAY9 = (dt.date(2024, 1, d) for d in (7, 8, 9))


@pytest.fixture(scope="module")
def tables(spark):
    return bronze(spark, YELLOW), bronze(spark, GREEN)


@pytest.fixture(scope="module")
def trips(tables):
    return labelled_trips(*tables).cache()


@pytest.fixture(scope="module")
def cents(tables):
    return labelled_trips(*tables, scale=2).cache()


def found(df):
    return {tuple(r) for r in df.collect()}


def test_labelled_trips_are_the_fact_with_its_dimensions(spark, tables, trips):
    dims = build_dimensions(*tables)
    joined = fact_trips(*tables, dims).join(dims.date, "date_id").join(dims.taxi, "taxi_id").join(dims.payment_type, "payment_type")
    joined = joined.join(dims.passenger_count, "passenger_count_id").join(dims.location.withColumnRenamed("locationid", "pickup_location_id"), "pickup_location_id")
    joined = joined.select(*trips.columns)
    assert trips.count() == 7 and joined.exceptAll(trips).isEmpty() and trips.exceptAll(joined).isEmpty()


def test_days(trips):
    daily = reports.daily_kpi_by_taxi(trips)
    assert found(daily.select("full_date", "taxi", "trips", "fare_amount", "total_amount", "trip_distance")) == {
        (DAY7, "YELLOW", 4, D(28), D(33), 152.5), (DAY9, "YELLOW", 1, D(0), D(1), 30.0), (DAY7, "GREEN", 1, D(5), D(5), 2.0), (DAY8, "GREEN", 1, D(6), D(6), 5.1),
    }
    assert found(reports.cumulative_daily_revenue(daily)) == {
        (DAY7, "YELLOW", D(33), D(33), 4), (DAY9, "YELLOW", D(1), D(34), 5), (DAY7, "GREEN", D(5), D(5), 1), (DAY8, "GREEN", D(6), D(11), 2),
    }
    assert found(reports.day_over_day_trips(daily)) == {
        (DAY7, "YELLOW", 4, None, None), (DAY9, "YELLOW", 1, 4, -3), (DAY7, "GREEN", 1, None, None), (DAY8, "GREEN", 1, 1, 0),
    }
    assert found(reports.green_share_by_day(trips)) == {(DAY7, 5, 1, 0.2), (DAY8, 1, 1, 1.0), (DAY9, 1, 0, 0.0)}


def test_zones(trips):
    assert found(reports.top_pickup_zones_per_day(trips, n=2)) == {(DAY7, 1, 50, 2), (DAY7, 2, 60, 2), (DAY8, 1, 210, 1), (DAY9, 1, 120, 1)}
    assert found(reports.zone_revenue_rank_by_borough(trips)) == {
        ("Manhattan", 60, 2, D(30), 1), ("Manhattan", 50, 2, D(3), 2), ("Brooklyn", 120, 1, D(1), 1), ("Queens", 210, 2, D(11), 1),
    }
    assert found(reports.borough_trip_summary(trips)) == {
        ("Manhattan", "YELLOW", 4, D(33), 152.5), ("Brooklyn", "YELLOW", 1, D(1), 30.0), ("Queens", "GREEN", 2, D(11), 7.1),
    }
    assert found(reports.affluence_revenue(trips)) == {
        ("High", "YELLOW", 2, D(3), D(3)), ("Medium", "YELLOW", 3, D(31), D(1)), ("Low", "GREEN", 2, D(11), D(0)),
    }
    assert found(reports.zone_pair_flows(trips)) == {(50, 101, 2, 2.5), (60, 101, 2, 150.0), (120, 101, 1, 30.0), (210, 101, 2, 7.1)}
    assert found(reports.approx_distinct_zones_per_day(trips)) == {(DAY7, 3.0), (DAY8, 1.0), (DAY9, 1.0)}


def test_money(trips, cents):
    card, dispute, free = "Credit card", "Dispute (payment issue)", "No charge (free ride)"
    assert found(reports.payment_mix(trips)) == {
        ("YELLOW", card, 3, D(43), D(3)), ("YELLOW", dispute, 1, D(-10), D(0)), ("YELLOW", free, 1, D(1), D(1)), ("GREEN", card, 2, D(11), D(0)),
    }
    assert found(reports.tip_rate_by_payment(cents)) == {
        ("YELLOW", card, 3, D(38), D("2.5"), 2.5 / 38), ("YELLOW", dispute, 1, D(-10), D(0), 0.0), ("YELLOW", free, 1, D(0), D(1), None),
        ("GREEN", card, 2, D(11), D(0), 0.0),
    }
    assert found(reports.negative_amount_trips(cents)) == {(DAY7, "YELLOW", 1, D(-10))}
    assert found(reports.airport_fee_share(cents)) == {(DAY7, "YELLOW", 4, 1, 0.25), (DAY9, "YELLOW", 1, 0, 0.0), (DAY7, "GREEN", 1, 0, 0.0), (DAY8, "GREEN", 1, 0, 0.0)}
    assert found(reports.approx_fare_quantiles(cents)) == {("YELLOW", 8.0, 20.0), ("GREEN", 5.0, 6.0)}


def test_rides(trips):
    assert found(reports.trip_duration_stats(trips)) == {
        (DAY7, "YELLOW", 4, 11.25, -5.0, 20.0, 1), (DAY9, "YELLOW", 1, 15.0, 15.0, 15.0, 0), (DAY7, "GREEN", 1, 15.0, 15.0, 15.0, 0), (DAY8, "GREEN", 1, 15.0, 15.0, 15.0, 0),
    }
    assert found(reports.distance_band_histogram(trips)) == {
        ("YELLOW", "0-1", 1), ("YELLOW", "0", 1), ("YELLOW", "1-2", 1), ("YELLOW", "100+", 1), ("YELLOW", "10-30", 1), ("GREEN", "1-2", 1), ("GREEN", "5-10", 1),
    }
    assert found(reports.passenger_count_distribution(trips)) == {("YELLOW", 1, 4, 0.8), ("YELLOW", 3, 1, 0.2), ("GREEN", 1, 2, 1.0)}
    assert found(reports.store_and_forward_rate(trips)) == {("YELLOW", 1, 4, 0, 0.0), ("YELLOW", 2, 1, 1, 1.0), ("GREEN", 1, 2, 0, 0.0)}
    assert found(reports.vendor_daily_volume(trips)) == {(1, DAY7, 4, D(30)), (2, DAY7, 1, D(8)), (1, DAY8, 1, D(6)), (1, DAY9, 1, D(1))}
    assert found(reports.hourly_demand(trips)) == {("YELLOW", "Sunday", 10, 4), ("YELLOW", "Tuesday", 10, 1), ("GREEN", "Sunday", 10, 1), ("GREEN", "Monday", 10, 1)}


def test_copies_are_found_also_with_nulls(spark):
    gap, other = trip(7, "5", vendorid=None, passenger_count=2), trip(7, "5", vendorid=2, passenger_count=None)
    copies = reports.duplicate_trips(bronze(spark, [gap, other, gap, trip(7, "1")]), bronze(spark, [other, gap]))
    assert [(r["dataset"], r["vendorid"], r["passenger_count"], r["copies"]) for r in copies.collect()] == [("yellow", None, 2, 2)]
