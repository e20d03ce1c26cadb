"""Small bronze tables built row by row for edge-case tests (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from medalstar.plans import taxi as T

BASE = {
    "vendorid": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 7, 10, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 7, 10, 15),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 50,
    "dolocationid": 101,
    "payment_type": 1,
    "fare_amount": "10,50",
    "extra": "1,00",
    "mta_tax": "0,50",
    "tip_amount": "2,49",
    "tolls_amount": "0",
    "improvement_surcharge": "1,00",
    "total_amount": "99,99",
    "congestion_surcharge": "2,50",
    "airport_fee": "0",
    "date": "2024-01-07",
    "taxi": "YELLOW",
}


def row(**changes) -> dict:
    out = dict(BASE)
    out.update(changes)
    return out


def bronze(spark, rows: list[dict]):
    """A bronze-shaped DataFrame with the stored column order and types."""
    return spark.createDataFrame([tuple(r[c] for c in T.BRONZE_COLUMNS) for r in rows], T.BRONZE_SCHEMA)


def empty(spark):
    return spark.createDataFrame([], T.BRONZE_SCHEMA)
