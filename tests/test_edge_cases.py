"""Hand-computed cases for the silver and gold build and the gates."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from medalstar.plans import gold, suites
from medalstar.plans.full_run import full_run
from medalstar.plans.silver import build_dimensions, dim_date, dim_location, dim_payment_type, dim_taxi, fact_trips
from medalstar.sources.tables import TableStore
from tests.bronze_rows import bronze, empty, row


def _fact(spark, yellow_rows, green_rows=(), scale=0):
    y, g = bronze(spark, list(yellow_rows)), bronze(spark, [dict(r, taxi="GREEN") for r in green_rows]) if green_rows else empty(spark)
    return fact_trips(y, g, build_dimensions(y, g), scale)


def test_base_row_total_rounds_each_part(spark):
    whole = _fact(spark, [row()]).select("total_amount", "fare_amount", "tip_amount").first()
    assert whole["total_amount"] == Decimal(19)
    assert whole["fare_amount"] == Decimal(11) and whole["tip_amount"] == Decimal(2)
    cents = _fact(spark, [row()], scale=2).select("total_amount").first()
    assert cents["total_amount"] == Decimal("17.99")


def test_refund_is_kept_and_rounds_away_from_zero(spark):
    r = _fact(spark, [row(fare_amount="-10,50")]).first()
    assert r["fare_amount"] == Decimal(-11) and r["total_amount"] == Decimal(-3)
    assert _fact(spark, [row(fare_amount="-10,50")], scale=2).first()["total_amount"] == Decimal("-3.01")


def test_decimal_point_reads_like_decimal_comma(spark):
    assert _fact(spark, [row(fare_amount="10.50")]).first()["total_amount"] == Decimal(19)


def test_float_noise_rounds_to_the_cent(spark):
    assert _fact(spark, [row(fare_amount="12,500000000000002")], scale=2).first()["fare_amount"] == Decimal("12.50")


@pytest.mark.parametrize("text", ["1.234,50", ""])
def test_unreadable_amount_fails_the_job(spark, text):
    with pytest.raises(PySparkException):
        _fact(spark, [row(fare_amount=text)]).collect()


def test_repeated_trip_gives_two_fact_rows(spark):
    assert _fact(spark, [row(), row()]).count() == 2


def test_incomplete_trip_is_dropped_but_its_zone_stays(spark):
    rows = [row(), row(passenger_count=None, pulocationid=7)]
    y = bronze(spark, rows)
    assert fact_trips(y, empty(spark), build_dimensions(y, empty(spark))).count() == 1
    ids = {r["locationid"] for r in dim_location(y, empty(spark)).collect()}
    assert 7 in ids


def test_two_spellings_of_a_day_give_one_date_row(spark):
    y = bronze(spark, [row(date="2024-01-07"), row(date="2024-1-7")])
    days = dim_date(y, empty(spark)).collect()
    assert len(days) == 1 and days[0]["dayofweek"] == "Sunday" and days[0]["date_id"] == 1
    assert _fact(spark, [row(date="2024-01-07"), row(date="2024-1-7")]).count() == 2


def test_invalid_date_text_fails(spark):
    y = bronze(spark, [row(date="2024-13-01")])
    with pytest.raises(PySparkException):
        dim_date(y, empty(spark)).collect()


def test_payment_labels(spark):
    y = bronze(spark, [row(payment_type=0), row(payment_type=7), row(payment_type=None)])
    names = {r["payment_type"]: r["name"] for r in dim_payment_type(y, empty(spark)).collect()}
    assert names == {0: "Unknown or Fraud", 7: "Unknown"}


LOCATION_BOUNDARIES = [
    (1, "Downtown Manhattan", "Manhattan", "Airport", "High"),
    (50, "Downtown Manhattan", "Manhattan", "Airport", "High"),
    (2, "Downtown Manhattan", "Manhattan", "Business", "High"),
    (49, "Downtown Manhattan", "Manhattan", "Business", "High"),
    (51, "Downtown Manhattan", "Manhattan", "Business", "Medium"),
    (99, "Downtown Manhattan", "Manhattan", "Business", "Medium"),
    (100, "Downtown Manhattan", "Manhattan", "Airport", "Medium"),
    (101, "Brooklyn Residential", "Brooklyn", "Residential", "Medium"),
    (150, "Brooklyn Residential", "Brooklyn", "Residential", "Medium"),
    (151, "Brooklyn Residential", "Brooklyn", "Residential", "Low"),
    (200, "Brooklyn Residential", "Brooklyn", "Residential", "Low"),
    (201, "Queens Commercial", "Queens", "Commercial", "Low"),
    (250, "Queens Commercial", "Queens", "Commercial", "Low"),
    (251, "Bronx Suburban", "Bronx", "Other", "Unknown"),
    (300, "Bronx Suburban", "Bronx", "Other", "Unknown"),
    (0, "Other Zone", "Unknown", "Other", "Unknown"),
    (301, "Other Zone", "Unknown", "Other", "Unknown"),
]


def test_location_boundaries(spark):
    y = bronze(spark, [row(pulocationid=i, dolocationid=i) for i, *_ in LOCATION_BOUNDARIES])
    got = {tuple(r) for r in dim_location(y, empty(spark)).collect()}
    assert got == set(LOCATION_BOUNDARIES)


def test_dim_location_keep_null_adds_default_row(spark):
    y = bronze(spark, [row(dolocationid=None)])
    rows = dim_location(y, empty(spark), keep_null=True).collect()
    assert (None, "Other Zone", "Unknown", "Other", "Unknown") in {tuple(r) for r in rows}
    assert len(rows) == 2


def test_null_taxi_takes_the_last_key(spark):
    y = bronze(spark, [row(), row(taxi=None)])
    g = bronze(spark, [row(taxi="GREEN")])
    keys = {r["taxi"]: r["taxi_id"] for r in dim_taxi(y, g).collect()}
    assert keys == {"GREEN": 1, "YELLOW": 2, None: 3}


def test_map_pairs_every_trip_with_every_taxi_type(spark):
    y = bronze(spark, [row()])
    g = bronze(spark, [row(taxi="GREEN")])
    dims = build_dimensions(y, g)
    fact = fact_trips(y, g, dims)
    crossed = gold.gold_map_analysis(fact, dims.taxi, dims.date, dims.location)
    matched = gold.gold_map_analysis(fact, dims.taxi, dims.date, dims.location, match_taxi=True)
    assert crossed.count() == 4 and matched.count() == 2
    assert {r["taxi"] for r in matched.collect()} == {"YELLOW", "GREEN"}


def test_bronze_limit_is_strict(spark):
    rows = [row() for _ in range(18)] + [row(extra=None), row(extra=None)]
    results = suites.bronze_results(bronze(spark, rows), bronze(spark, [row(taxi="GREEN")]))
    extra = results.where("dataset = 'yellow' AND column_name = 'extra'").first()
    assert extra["value"] == 10.0 and extra["passed"] is False
    assert suites.bronze_verdict(bronze(spark, rows), bronze(spark, [row(taxi="GREEN")])).first()["status"] == "failed"


def test_missing_column_fails_its_checks_without_raising(spark):
    green = bronze(spark, [row(taxi="GREEN")]).drop("airport_fee")
    results = suites.bronze_results(bronze(spark, [row()]), green).where("dataset = 'green'")
    failed = {(r["metric"], r["column_name"]) for r in results.where("NOT passed").collect()}
    assert failed == {("schema", None), ("missing_percent", "airport_fee")}
    assert results.where("column_name = 'airport_fee'").first()["value"] is None


def test_empty_table_scores_zero(spark):
    results = suites.bronze_results(empty(spark), empty(spark))
    assert results.count() == 42
    assert results.where("NOT passed").count() == 0
    assert results.where("metric = 'missing_percent' AND value <> 0").count() == 0


def test_month_values_invalid_and_missing(spark):
    from medalstar.operators.quality import check_thresholds, invalid_percent, missing_percent

    months = spark.createDataFrame([(1,), (12,), (13,), (None,)], "month bigint")
    checks = [invalid_percent("t", "month", range(1, 13), "=", 0), missing_percent("t", "month", "=", 0)]
    got = {r["metric"]: (r["value"], r["passed"]) for r in check_thresholds(months, checks).collect()}
    assert got == {"invalid_percent": (25.0, False), "missing_percent": (25.0, False)}


def _statuses(result):
    return {r["table_name"]: (r["status"], r["row_count"], r["outcome"]) for r in result.collect()}


def test_full_run_stops_at_a_failing_bronze_gate(spark):
    store = TableStore(spark, "edge_bronze_fails")
    rows = [row() for _ in range(18)] + [row(extra=None), row(extra=None)]
    statuses = _statuses(full_run(bronze(spark, rows), bronze(spark, [row(taxi="GREEN")]), store))
    assert all(v == ("skipped", None, "failed_bronze") for v in statuses.values())
    assert len(statuses) == 8
    assert not store.exists("silver_fact_table")


def test_full_run_writes_silver_but_not_gold_when_silver_fails(spark):
    store = TableStore(spark, "edge_silver_fails")
    yellow = bronze(spark, [row() for _ in range(19)] + [row(taxi=None)])
    statuses = _statuses(full_run(yellow, bronze(spark, [row(taxi="GREEN")]), store))
    assert statuses["silver_dim_taxi"] == ("written", 3, "failed_silver")
    assert statuses["silver_fact_table"] == ("written", 20, "failed_silver")
    assert statuses["gold_general_kpi"] == ("skipped", None, "failed_silver")
    assert not store.exists("gold_general_kpi")


def test_full_run_rerun_replaces_tables(spark):
    store = TableStore(spark, "edge_rerun")
    yellow, green = bronze(spark, [row(), row(pulocationid=7)]), bronze(spark, [row(taxi="GREEN")])
    first = _statuses(full_run(yellow, green, store))
    second = _statuses(full_run(yellow, green, store))
    assert first == second
    assert first["gold_map_analysis"] == ("written", 6, "success")
    assert store.read("silver_fact_table").count() == 3
    assert store.read("silver_fact_table").where(F.col("total_amount") == 19).count() == 3
