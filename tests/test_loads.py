"""Tables that grow by loads: keys stay, readers see whole loads, and gates judge all deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medalstar.plans import jobs, star_loads
from medalstar.plans import taxi as T
from medalstar.plans.audits import star_audit
from medalstar.plans.context import Run
from medalstar.plans.full_run import full_run
from medalstar.plans.star_loads import load_delivery, name_star
from medalstar.sources.loads import LoadedTables, current_days, deliver_days
from medalstar.sources.tables import TableStore
from tests.bronze_rows import bronze, empty, row


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _star(spark, name):
    return LoadedTables(TableStore(spark, name), "star")


def test_two_deliveries_give_the_tables_of_one_build(spark, sf001):
    run, tables = Run(spark, sf001), _star(spark, "two_deliveries")
    early = F.coalesce(F.col("date") <= "2024-01-20", F.lit(False))
    assert load_delivery(tables, "a", run.yellow.where(early), run.green.where("false")) == "success"
    name_star(tables)
    store = tables.store
    first = {name: _rows(store.read(name)) for name in T.SILVER_TABLES}
    assert load_delivery(tables, "b", run.yellow.where(~early), run.green) == "success"
    assert load_delivery(tables, "b", run.yellow.where(~early), run.green) == "loaded before"
    for name in T.SILVER_TABLES:
        assert set(first[name]) <= set(_rows(store.read(name)))
    whole = TableStore(spark, "one_build")
    full_run(run.yellow, run.green, whole)
    for name in (*T.GOLD_TABLES, T.DIM_LOCATION, T.DIM_PAYMENT_TYPE):
        assert _rows(store.read(name)) == _rows(whole.read(name))
    keys = ["date_id", "taxi_id", "passenger_count_id"]
    assert _rows(store.read(T.FACT_TABLE).drop(*keys)) == _rows(whole.read(T.FACT_TABLE).drop(*keys))
    assert {r[0]: r[1] for r in store.read(T.DIM_TAXI).select("taxi", "taxi_id").collect()} == {"YELLOW": 1, "GREEN": 2}
    audit = star_audit({name: store.read(name) for name in T.SILVER_TABLES}).collect()
    assert all(r["orphan_rows"] == r["repeated_keys"] == 0 and r["fact_rows"] == len(_rows(store.read(T.FACT_TABLE))) for r in audit)


def test_a_load_that_breaks_off_is_not_seen_and_can_be_repeated(spark, monkeypatch):
    tables, green = _star(spark, "broken_load"), bronze(spark, [row(taxi="GREEN")])
    load_delivery(tables, "a", bronze(spark, [row()]), empty(spark))
    name_star(tables)

    def stopped(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "finish", stopped)
        with pytest.raises(RuntimeError):
            load_delivery(tables, "b", empty(spark), green)
    read = tables.store.read
    assert read(T.FACT_TABLE).count() == read(T.GOLD_MAP_ANALYSIS).count() == read(T.DIM_TAXI).count() == 1
    assert load_delivery(tables, "b", empty(spark), green) == "success"
    assert (read(T.FACT_TABLE).count(), read(T.GOLD_MAP_ANALYSIS).count(), read(T.DIM_TAXI).count()) == (2, 4, 2)


def test_the_bronze_gate_judges_all_rows_delivered_so_far(spark):
    tables = _star(spark, "gated_loads")
    load_delivery(tables, "a", bronze(spark, [row() for _ in range(19)]), empty(spark))
    # One row in 20 lacks a value: fine over both deliveries, though not in the second alone.
    assert load_delivery(tables, "b", bronze(spark, [row(extra=None)]), empty(spark)) == "success"
    assert load_delivery(tables, "c", bronze(spark, [row(extra=None)] * 5), empty(spark)) == "failed_bronze"
    assert [load.delivery for load in tables.loads()] == ["a", "b"]


def test_gold_catches_up_after_a_failed_silver_gate(spark, monkeypatch):
    tables = _star(spark, "late_gold")
    load_delivery(tables, "a", bronze(spark, [row()]), empty(spark))
    with monkeypatch.context() as patch:
        patch.setattr(star_loads, "gate_passes", lambda verdict: verdict.first()["test"] == "check_bronze")
        assert load_delivery(tables, "b", bronze(spark, [row(), row()]), empty(spark)) == "failed_silver"
    name_star(tables)
    assert (tables.store.read(T.FACT_TABLE).count(), tables.store.read(T.GOLD_GENERAL_KPI).count()) == (3, 1)
    load_delivery(tables, "c", empty(spark), bronze(spark, [row(taxi="GREEN")]))
    assert (tables.store.read(T.GOLD_GENERAL_KPI).count(), tables.store.read(T.GOLD_MAP_ANALYSIS).count()) == (4, 8)


def test_only_covered_days_are_written(spark):
    tables = LoadedTables(TableStore(spark, "days"), "trips")

    def rows(*pairs):
        return spark.createDataFrame([(day and dt.date(2024, 1, day), n) for day, n in pairs], "day date, n int")

    deliver_days(tables, "a", {"trips": rows((1, 1), (1, 2), (2, 3), (None, 4))})
    deliver_days(tables, "b", {"trips": rows((2, 5), (3, 6))})
    written = tables.read("trips", tables.loads()[1:])
    assert sorted(r["n"] for r in written.collect()) == [5, 6]
    assert sorted(r["n"] for r in current_days(tables, "trips").collect()) == [1, 2, 4, 5, 6]
    deliver_days(tables, "b again", {"trips": rows((2, 5), (3, 6))})
    assert sorted(r["n"] for r in current_days(tables, "trips").collect()) == [1, 2, 4, 5, 6]


def test_redelivered_days_twice_in_one_store(spark, sf001):
    first = _rows(jobs.replace_redelivered_days(spark, sf001))
    assert _rows(jobs.replace_redelivered_days(spark, sf001)) == first


def test_star_audit_counts_dead_references(spark):
    fact = spark.createDataFrame([(1, 1, 7, 8, 1, 1), (9, 1, 7, 7, None, 1)], ", ".join(f"{c} bigint" for c in ("date_id", "taxi_id", "pickup_location_id", "dropoff_location_id", "payment_type", "passenger_count_id")))
    ids = lambda name, *values: spark.createDataFrame([(v,) for v in values], f"{name} bigint")
    tables = {
        T.FACT_TABLE: fact, T.DIM_DATE: ids("date_id", 1, 2), T.DIM_TAXI: ids("taxi_id", 1, 1), T.DIM_LOCATION: ids("locationid", 7, 8, 9),
        T.DIM_PAYMENT_TYPE: ids("payment_type", 1, None), T.DIM_PASSENGER_COUNT: ids("passenger_count_id"),
    }
    got = {r["column_name"]: tuple(r)[2:] for r in star_audit(tables).collect()}
    assert got == {
        "date_id": (2, 1, 0, 1), "taxi_id": (2, 0, 1, 0), "pickup_location_id": (2, 0, 0, 2), "dropoff_location_id": (2, 0, 0, 1),
        "payment_type": (2, 1, 0, 1), "passenger_count_id": (2, 2, 0, 0),
    }
