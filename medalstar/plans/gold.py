"""Gold layer: the trip-level KPI table and the map table for the reporting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame

from medalstar.operators.star import DEFAULT_BROADCAST_ROWS, cross_dimension, denormalize, lookup_roles
from medalstar.plans.silver import Dimensions


def gold_general_kpi(fact: DataFrame, dim_taxi: DataFrame, dim_date: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each fact trip's day, taxi type, fare, total, distance and two surcharges."""
    joined = denormalize(
        fact,
        [
            (dim_date, {"date_id": "date_id"}, {"full_date": "full_date"}),
            (dim_taxi, {"taxi_id": "taxi_id"}, {"taxi": "taxi"}),
        ],
        max_broadcast_rows,
    )
    return joined.select(
        "full_date", "taxi", "fare_amount", "total_amount", "trip_distance", "congestion_surcharge", "improvement_surcharge"
    )


def gold_map_analysis(
    fact: DataFrame,
    dim_taxi: DataFrame,
    dim_date: DataFrame,
    dim_location: DataFrame,
    match_taxi: bool = False,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Trips with their day and pickup-zone labels; the drop-off stays a bare id.

    By default every trip is paired with every taxi type, so the table has
    ``fact rows x taxi types`` rows and most pairs carry another trip's type: this is
    how the published map table is defined.  ``match_taxi=True`` pairs each trip with
    its own type only.
    """
    joined = denormalize(
        fact,
        [
            (dim_date, {"date_id": "date_id"}, {"full_date": "full_date"}),
            (
                dim_location,
                {"pickup_location_id": "locationid"},
                {"zonename": "zonename", "borough": "borough", "affluencerating": "affluencerating"},
            ),
        ],
        max_broadcast_rows,
    )
    if match_taxi:
        joined = denormalize(joined, [(dim_taxi, {"taxi_id": "taxi_id"}, {"taxi": "taxi"})], max_broadcast_rows)
    else:
        joined = cross_dimension(joined, dim_taxi.select("taxi"), max_broadcast_rows)
    return joined.select(
        "full_date", "taxi", "trip_distance", "pickup_location_id", "dropoff_location_id", "zonename", "borough", "affluencerating"
    )


ZONE_LABELS = ("zonename", "borough", "servicezone", "affluencerating")


def gold_trip_details(fact: DataFrame, dims: Dimensions, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One wide row per fact trip: its dimension values, and zone labels of both its ends."""
    described = denormalize(
        fact,
        [
            (dims.date, {"date_id": "date_id"}, {"full_date": "full_date", "dayofweek": "dayofweek"}),
            (dims.taxi, {"taxi_id": "taxi_id"}, {"taxi": "taxi"}),
            (dims.passenger_count, {"passenger_count_id": "passenger_count_id"}, {"passenger_count": "passenger_count"}),
            (dims.payment_type, {"payment_type": "payment_type"}, {"name": "payment_name"}),
        ],
        max_broadcast_rows,
    )
    ends = {f"{end}_location_id": {label: f"{end}_{label}" for label in ZONE_LABELS} for end in ("pickup", "dropoff")}
    zoned = lookup_roles(described, dims.location, "locationid", ends, max_broadcast_rows)
    zones = [column for key, labels in ends.items() for column in (key, *labels.values())]
    return zoned.select(
        "full_date", "dayofweek", "taxi", "passenger_count", "payment_name", *zones, "pickup_datetime", "dropoff_datetime",
        "trip_distance", "fare_amount", "tip_amount", "total_amount",
    )
