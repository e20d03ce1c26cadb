"""Feed preparation and landing: the parts whose exact rows are open are tested by law."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from medalstar.plans import feeds, jobs
from medalstar.plans import taxi as T
from medalstar.sources.files import read_table_file

START = dt.datetime(2024, 1, 1)


def _per_day_counts(folder, per_day):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT CAST(tpep_pickup_datetime AS DATE), COUNT(*) FROM read_parquet('{folder}/yellow_tripdata.parquet') "
        f"WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' GROUP BY 1"
    ).fetchall()
    return {d: min(per_day, n) for d, n in rows}


def test_prepare_yellow_keeps_each_days_latest_rows(spark, sf001):
    per_day = 300
    raw = read_table_file(spark, sf001, "yellow_tripdata")
    prepared = feeds.prepare_yellow(raw, per_day=per_day)
    assert prepared.columns == T.RAW_COLUMNS + ["date", "taxi"]
    got = {r["date"]: r["n"] for r in prepared.groupBy("date").agg(F.count("*").alias("n")).collect()}
    assert got == _per_day_counts(sf001, per_day)
    kept_min = {r["date"]: r["m"] for r in prepared.groupBy("date").agg(F.min(T.PICKUP).alias("m")).collect()}
    recent = raw.where(F.col(T.PICKUP) >= F.lit(START)).withColumn("date", F.to_date(T.PICKUP))
    dropped = recent.select(*T.RAW_COLUMNS, "date").exceptAll(prepared.select(*T.RAW_COLUMNS, "date"))
    for r in dropped.groupBy("date").agg(F.max(T.PICKUP).alias("m")).collect():
        assert r["m"] <= kept_min[r["date"]]
    assert prepared.where(F.col("taxi") != "YELLOW").count() == 0


def test_prepare_yellow_same_rows_under_any_partitioning(spark, sf001):
    raw = read_table_file(spark, sf001, "yellow_tripdata")
    a = feeds.prepare_yellow(raw, per_day=50)
    b = feeds.prepare_yellow(raw.repartition(7), per_day=50)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ties_at_the_cut_are_broken_the_same_way(spark):
    rows = [(1, dt.datetime(2024, 1, 3, 9), 1.0), (2, dt.datetime(2024, 1, 3, 9), 2.0), (3, dt.datetime(2024, 1, 3, 9), 3.0)]
    df = spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime timestamp_ntz, trip_distance double")
    from medalstar.operators.ordering import last_n_per_group

    picks = set()
    for parts in (1, 2, 3):
        kept = last_n_per_group(df.repartition(parts).withColumn("d", F.to_date(T.PICKUP)), "d", T.PICKUP, 2)
        picks.add(frozenset(r["VendorID"] for r in kept.collect()))
    assert len(picks) == 1 and len(next(iter(picks))) == 2


def test_prepared_yellow_export_reads_back(spark, sf001):
    exported = jobs.prepare_yellow(spark, sf001)
    direct = feeds.prepare_yellow(read_table_file(spark, sf001, "yellow_tripdata"))
    assert exported.schema == T.PREPARED_YELLOW_SCHEMA
    assert exported.exceptAll(direct).count() == 0 and direct.exceptAll(exported).count() == 0


def test_prepare_green_conforms_without_filtering(spark, sf001):
    prepared = jobs.prepare_green(spark, sf001)
    assert prepared.schema == T.PREPARED_GREEN_SCHEMA
    assert prepared.count() == read_table_file(spark, sf001, "green_tripdata").count()
    assert prepared.where(F.col("Airport_fee") != 0).count() == 0


def _parse_back(df):
    cols = []
    for c in df.columns:
        if c in T.BRONZE_AMOUNTS:
            cols.append(F.replace(F.col(c), F.lit(","), F.lit(".")).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def test_landing_then_parsing_loses_no_value(spark, sf001):
    for job, prepare, raw in (
        (jobs.land_bronze_yellow, feeds.prepare_yellow, "yellow_tripdata"),
        (jobs.land_bronze_green, feeds.prepare_green, "green_tripdata"),
    ):
        landed = job(spark, sf001)
        assert landed.schema == T.BRONZE_SCHEMA
        assert landed.where(F.col("fare_amount").contains(".")).count() == 0
        prepared = prepare(read_table_file(spark, sf001, raw))
        expected = prepared.select(
            *[
                (F.col(c).cast("bigint") if c.lower() in T.CODE_COLUMNS else F.col(c)).alias(c.lower())
                for c in T.RAW_COLUMNS
            ],
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            "taxi",
        )
        back = _parse_back(landed)
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_latest_trips_keeps_the_newest(spark, sf001):
    raw = read_table_file(spark, sf001, "yellow_tripdata")
    latest = feeds.latest_trips(raw, n=1000)
    assert latest.count() == 1000
    cut = latest.agg(F.min(T.PICKUP)).first()[0]
    newer = raw.where(F.col(T.PICKUP) > F.lit(cut)).count()
    assert newer <= 1000
    assert jobs.latest_yellow_trips(spark, sf001).count() == raw.where(F.col(T.PICKUP) >= F.lit(START)).count()


def test_feed_schema_comparison_lists_stored_columns(spark, sf001):
    got = {(r["dataset"], r["position"]): (r["column_name"], r["data_type"]) for r in jobs.feed_schema_comparison(spark, sf001).collect()}
    assert got[("yellow", 1)] == ("VendorID", "int")
    assert got[("green", 2)] == ("lpep_pickup_datetime", "timestamp_ntz")
    assert got[("yellow", 10)] == ("payment_type", "bigint")
    assert len(got) == 39


def test_merge_tree_keeps_the_same_rows_as_one_ranking(spark, sf001):
    from medalstar.operators.ordering import last_n, last_n_per_group

    recent = read_table_file(spark, sf001, "yellow_tripdata").withColumn("date", F.to_date(T.PICKUP))
    one = last_n_per_group(recent.coalesce(1), "date", T.PICKUP, 40)
    tree = last_n_per_group(recent.repartition(29), "date", T.PICKUP, 40, fan_in=3)
    assert one.count() == tree.count()
    assert one.exceptAll(tree).count() == 0 and tree.exceptAll(one).count() == 0
    top = last_n(recent.coalesce(1), T.PICKUP, 777)
    top_tree = last_n(recent.repartition(17), T.PICKUP, 777, fan_in=2)
    assert top.exceptAll(top_tree).count() == 0 and top_tree.count() == 777
