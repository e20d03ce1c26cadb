"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per name: the raw files ``yellow_tripdata`` and
``green_tripdata``, the bronze tables ``yellow`` and ``green``, and ``check_rules``.
Jobs that publish a table write it to the session's warehouse (replacing earlier
contents) and return the stored table; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalstar.functions import to_day
from medalstar.operators.profiling import latest_timestamp, null_profile, profile_schema, profile_shape
from medalstar.operators.sets import union_all
from medalstar.plans import audits, bronze, feeds, forecast, gold, models, reports, rides, silver, suites, zones
from medalstar.plans import full_run as full_run_plan
from medalstar.plans import taxi as T
from medalstar.plans.context import Run
from medalstar.sources.files import load_delimited, sink_csv
from medalstar.sources.loads import LoadedTables, current_days, deliver_days
from medalstar.sources.tables import Release, sql_transform, store_transform
from medalstar.streaming import bronze as bronze_streams


# --- silver dimensions -------------------------------------------------------------

def dim_passenger_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.store.write(silver.dim_passenger_count(run.yellow, run.green), T.DIM_PASSENGER_COUNT)


def dim_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.store.write(silver.dim_taxi(run.yellow, run.green), T.DIM_TAXI)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.store.write(silver.dim_date(run.yellow, run.green), T.DIM_DATE)


def dim_date_keep_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return silver.dim_date(run.yellow, run.green, keep_null=True)


def dim_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.store.write(silver.dim_payment_type(run.yellow, run.green), T.DIM_PAYMENT_TYPE)


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.store.write(silver.dim_location(run.yellow, run.green), T.DIM_LOCATION)


def dim_location_keep_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return silver.dim_location(run.yellow, run.green, keep_null=True)


# --- fact -------------------------------------------------------------------------

def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five dimensions, then the fact built from them."""
    return Run(spark, tables_dir).stored_fact()


def fact_trips_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Run(spark, tables_dir).fact(scale=2)


def fact_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return run.store.write(silver.fact_quarantine(run.yellow, run.green), "silver_fact_quarantine")


def repair_incomplete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trips that can be recovered, and the star schema with them in its fact."""
    run = Run(spark, tables_dir)
    release = Release(run.store)
    recovered = release.write(bronze.recovered_trips({"yellow": run.yellow, "green": run.green}), "silver_recovered_trips")
    yellow, green = (bronze.repaired(df).select(*T.BRONZE_COLUMNS) for df in (run.yellow, run.green))
    dims = silver.store_dimensions(release, silver.build_dimensions(yellow, green))
    release.write(silver.fact_trips(yellow, green, dims), T.FACT_TABLE)
    release.publish()
    return recovered


def fact_in_pickup_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact by pickup time and with trip numbers, for reports on single days."""
    run = Run(spark, tables_dir)
    fact = run.stored_fact()
    return run.store.write(silver.fact_in_pickup_order(fact), "silver_fact_by_pickup")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.quarantine_summary(silver.fact_quarantine(run.yellow, run.green))


def amount_text_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.amount_text_forms(run.yellow, run.green)


# --- gold -------------------------------------------------------------------------

def gold_general_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    fact = run.stored_fact()
    dims = run.dimensions()
    return run.store.write(gold.gold_general_kpi(fact, dims.taxi, dims.date), T.GOLD_GENERAL_KPI)


def gold_map_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    fact = run.stored_fact()
    dims = run.dimensions()
    return run.store.write(gold.gold_map_analysis(fact, dims.taxi, dims.date, dims.location), T.GOLD_MAP_ANALYSIS)


def gold_map_analysis_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    dims = run.dimensions()
    return gold.gold_map_analysis(run.fact(), dims.taxi, dims.date, dims.location, match_taxi=True)


def gold_trip_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one wide row per fact trip, labelled at both ends, for dashboards."""
    run = Run(spark, tables_dir)
    dims = run.dimensions()
    dims.tables()
    return run.store.write(gold.gold_trip_details(run.fact(), dims), "gold_trip_details")


# --- quality checks ----------------------------------------------------------------

def bronze_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return suites.bronze_results(run.yellow, run.green).select(*suites.CHECK_COLUMNS)


def bronze_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return suites.bronze_verdict(run.yellow, run.green)


def silver_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return suites.silver_results(run.dimensions()).select(*suites.CHECK_COLUMNS)


def silver_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return suites.silver_verdict(run.dimensions())


def all_suites_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return suites.all_suites_verdict(run.yellow, run.green, run.dimensions())


def check_rules_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    datasets = {"yellow": run.yellow, "green": run.green, **run.dimensions().tables()}
    return suites.rule_results(run.table("check_rules"), datasets)


# --- the whole run ----------------------------------------------------------------

def full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return full_run_plan.full_run(run.yellow, run.green, run.store)


def month_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw trip files to the gold tables, through both gates."""
    run = Run(spark, tables_dir)
    return full_run_plan.month_to_gold(run.table("yellow_tripdata"), run.table("green_tripdata"), run.store)


# --- feed preparation and landing ---------------------------------------------------

def _export_folder(run: Run, name: str) -> str:
    return run.store.new_folder(name)


def prepare_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare the raw yellow file, export it as a delimited file and return the export."""
    run = Run(spark, tables_dir)
    path = _export_folder(run, "prepared_yellow")
    sink_csv(feeds.prepare_yellow(run.table("yellow_tripdata")), path)
    return load_delimited(spark, path, T.PREPARED_YELLOW_SCHEMA)


def prepare_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the raw green file, export it as a delimited file and return the export."""
    run = Run(spark, tables_dir)
    path = _export_folder(run, "prepared_green")
    sink_csv(feeds.prepare_green(run.table("green_tripdata")), path)
    return load_delimited(spark, path, T.PREPARED_GREEN_SCHEMA)


def land_bronze_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare and export yellow, read the export with a declared schema, store bronze ``yellow``."""
    prepared = prepare_yellow(spark, tables_dir)
    return Run(spark, tables_dir).store.write(feeds.land_bronze(prepared), "yellow")


def land_bronze_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform and export green, read the export with a declared schema, store bronze ``green``."""
    prepared = prepare_green(spark, tables_dir)
    return Run(spark, tables_dir).store.write(feeds.land_bronze(prepared), "green")


def replace_redelivered_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the days that the raw files cover in the stored bronze tables, and return these.

    The first delivery stores both tables by day.  Later ones write only the days they cover.
    """
    run = Run(spark, tables_dir)
    tables = LoadedTables(run.store, "bronze", tables_dir)
    new = bronze.whole_month(run.table("yellow_tripdata"), run.table("green_tripdata"))
    parts = new if tables.loads() else {name: bronze.replace_days(run.table(name), rows) for name, rows in new.items()}
    deliver_days(tables, "raw files", {name: bronze.with_day(rows) for name, rows in parts.items()})
    return union_all([current_days(tables, name).select(F.lit(name).alias("dataset"), *T.BRONZE_COLUMNS) for name in new])


def stored_star_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole build, then audit the star schema it has stored, read by name."""
    run = Run(spark, tables_dir)
    outcome = full_run_plan.full_run(run.yellow, run.green, run.store).first()["outcome"]
    audit = audits.star_audit(run.store.read_together(T.SILVER_TABLES)) if outcome != "failed_bronze" else None
    return spark.createDataFrame([], audits.STAR_AUDIT_SCHEMA) if audit is None else audit


def feed_day_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return audits.feed_day_anomalies({"yellow": run.yellow, "green": run.green})


def raw_bronze_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and dollars lost or repeated between the raw files and bronze, per pickup day."""
    run = Run(spark, tables_dir)
    return bronze.reconcile(_raw_feeds(run), {"yellow": run.yellow, "green": run.green})


def latest_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.latest_trips(Run(spark, tables_dir).table("yellow_tripdata"))


def yellow_pickup_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.pickup_days(Run(spark, tables_dir).table("yellow_tripdata"))


# --- profiling --------------------------------------------------------------------

def _raw_feeds(run: Run) -> dict[str, tuple[DataFrame, str]]:
    return {
        "yellow": (run.table("yellow_tripdata"), "tpep_pickup_datetime"),
        "green": (run.table("green_tripdata"), "lpep_pickup_datetime"),
    }


def latest_pickup_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    parts = [
        latest_timestamp(df, pickup, "latest_pickup").select(F.lit(name).alias("feed"), "latest_pickup")
        for name, (df, pickup) in _raw_feeds(run).items()
    ]
    return union_all(parts)


TRIP_TABLES = ("yellow_tripdata", "green_tripdata", "yellow", "green")


def feed_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return union_all([profile_shape(run.table(name), name) for name in TRIP_TABLES])


def feed_schema_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return profile_schema(spark, {name: df for name, (df, _) in _raw_feeds(run).items()})


def raw_feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    parts = [null_profile(df, name) for name, (df, _) in _raw_feeds(run).items()]
    return union_all(parts).select("dataset", "column_name", "null_rows", "missing_percent")


def bronze_null_profile_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    parts = [
        null_profile(df.withColumn("__day", to_day(F.col("date"))), name, T.BRONZE_COLUMNS, by=["__day"])
        for name, df in (("yellow", run.yellow), ("green", run.green))
    ]
    return union_all(parts).select("dataset", F.col("__day").alias("day"), "column_name", "rows", "missing_percent")


def valid_values_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.valid_values_profile(run.yellow, run.green)


def unparseable_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.unparseable_amounts(run.yellow, run.green)


def fact_row_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.fact_row_loss(run.yellow, run.green)


def total_amount_discrepancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.total_amount_discrepancy(run.yellow, run.green)


def invalid_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.invalid_trip_times(run.yellow, run.green)


def duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return reports.duplicate_trips(run.yellow, run.green)


def out_of_month_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    tables = {
        "yellow_tripdata": (run.table("yellow_tripdata"), "tpep_pickup_datetime"),
        "green_tripdata": (run.table("green_tripdata"), "lpep_pickup_datetime"),
        "yellow": (run.yellow, T.PICKUP),
        "green": (run.green, T.PICKUP),
    }
    return reports.out_of_month_pickups(tables)


# --- reports over complete trips --------------------------------------------------

def daily_kpi_by_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_kpi_by_taxi(Run(spark, tables_dir).trips())


def green_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.green_share_by_day(Run(spark, tables_dir).trips())


def cumulative_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cumulative_daily_revenue(reports.daily_kpi_by_taxi(Run(spark, tables_dir).trips()))


def day_over_day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.day_over_day_trips(reports.daily_kpi_by_taxi(Run(spark, tables_dir).trips()))


def borough_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_trip_summary(Run(spark, tables_dir).trips())


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix(Run(spark, tables_dir).trips())


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_demand(Run(spark, tables_dir).trips())


def top_pickup_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_pickup_zones_per_day(Run(spark, tables_dir).trips())


def affluence_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.affluence_revenue(Run(spark, tables_dir).trips())


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.passenger_count_distribution(Run(spark, tables_dir).trips())


def vendor_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_daily_volume(Run(spark, tables_dir).trips())


def store_and_forward_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_and_forward_rate(Run(spark, tables_dir).trips())


def trip_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_duration_stats(Run(spark, tables_dir).trips())


def zone_revenue_rank_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_revenue_rank_by_borough(Run(spark, tables_dir).trips())


def distance_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_band_histogram(Run(spark, tables_dir).trips())


def approx_distinct_zones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_zones_per_day(Run(spark, tables_dir).trips())


def tip_rate_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_rate_by_payment(Run(spark, tables_dir).trips(scale=2))


def airport_fee_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_fee_share(Run(spark, tables_dir).trips(scale=2))


def negative_amount_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_amount_trips(Run(spark, tables_dir).trips(scale=2))


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_fare_quantiles(Run(spark, tables_dir).trips(scale=2))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_pair_flows(Run(spark, tables_dir).trips())


# --- single rides -------------------------------------------------------------------

def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return rides.trips_under_way(run.table("yellow_tripdata"), run.table("green_tripdata"))


def overcharged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return rides.overcharged_trips(run.table("yellow_tripdata"), run.table("green_tripdata"))


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return rides.shared_ride_potential(run.table("yellow_tripdata"), run.table("green_tripdata"))


# --- user SQL ---------------------------------------------------------------------

# An example transform: daily trips and fares per taxi tag over both bronze tables,
# written with a common table expression and a derived table.
DAILY_FARES_SQL = """
WITH trips AS (
    SELECT taxi, CAST(date AS DATE) AS day, CAST(REPLACE(fare_amount, ',', '.') AS DECIMAL(38, 2)) AS fare
    FROM {yellow} WHERE date IS NOT NULL AND fare_amount IS NOT NULL
    UNION ALL
    SELECT taxi, CAST(date AS DATE) AS day, CAST(REPLACE(fare_amount, ',', '.') AS DECIMAL(38, 2)) AS fare
    FROM {green} WHERE date IS NOT NULL AND fare_amount IS NOT NULL
)
SELECT taxi, day, trips, fare_total
FROM (SELECT taxi, day, COUNT(*) AS trips, SUM(fare) AS fare_total FROM trips GROUP BY taxi, day) AS daily
"""


def custom_sql_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return sql_transform(spark, DAILY_FARES_SQL, yellow=run.yellow, green=run.green)


# An example of a stored transform: typical speeds by pickup borough and hour.  The exact
# median is found in two steps, so that no task sorts a borough's trips: hundredths of a
# mile an hour are counted first, then the single speeds in those that hold the middle.
BOROUGH_SPEEDS_SQL = """
WITH speeds AS (
    SELECT borough, hour(pickup_datetime) AS hour,
           trip_distance / (timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime) / 3.6e9D) AS mph
    FROM {trips} JOIN {locations} ON pickup_location_id = locationid
    WHERE dropoff_datetime > pickup_datetime
),
bins AS (SELECT borough, hour, floor(mph * 100) AS bin, count(*) AS n FROM speeds GROUP BY ALL),
placed AS (
    SELECT borough, hour, bin, n, sum(n) OVER (PARTITION BY borough, hour) AS trips,
           sum(n) OVER (PARTITION BY borough, hour ORDER BY bin) - n AS below
    FROM bins
),
middle AS (SELECT * FROM placed WHERE below <= trips DIV 2 AND below + n >= (trips + 1) DIV 2),
candidates AS (
    SELECT s.borough, s.hour, s.mph, m.trips, m.below, count(*) AS n
    FROM speeds s JOIN middle m ON s.borough = m.borough AND s.hour = m.hour AND floor(s.mph * 100) = m.bin
    GROUP BY ALL
),
ranked AS (
    SELECT *, min(below) OVER (PARTITION BY borough, hour) + sum(n) OVER (PARTITION BY borough, hour ORDER BY mph) AS upto
    FROM candidates
)
SELECT borough, hour, trips, avg(mph) AS median_mph
FROM ranked WHERE upto - n <= trips DIV 2 AND upto >= (trips + 1) DIV 2
GROUP BY borough, hour, trips
"""


def store_sql_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the median cab speed per pickup borough and hour as ``gold_borough_speeds``."""
    run = Run(spark, tables_dir)
    return store_transform(run.store, BOROUGH_SPEEDS_SQL, "gold_borough_speeds", trips=run.fact(), locations=run.dimensions().location)


# --- incremental jobs over bronze streams -------------------------------------------

def stream_bronze_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_streams.missing_rates(spark, tables_dir, Run(spark, tables_dir).store)


def stream_daily_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_streams.daily_kpi(spark, tables_dir, Run(spark, tables_dir).store)


def stream_dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_streams.dedup_rows(spark, tables_dir, Run(spark, tables_dir).store)


def stream_pickup_demand_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_streams.pickup_demand(spark, tables_dir, Run(spark, tables_dir).store)


def stream_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key newly arrived trips and append them to the fact; keys given once never change."""
    run = Run(spark, tables_dir)
    return bronze_streams.fact_append(spark, tables_dir, run.store, run.dimensions())


# --- zones and models ---------------------------------------------------------------

def zone_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_pagerank(Run(spark, tables_dir).trips())


def zone_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_connected_components(Run(spark, tables_dir).trips())


def zone_demand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_demand_clusters(Run(spark, tables_dir).trips())


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickups per zone in the month's last week, forecast from the weeks before."""
    feeds_read = _raw_feeds(Run(spark, tables_dir)).values()
    pickups = union_all([df.select(F.col("PULocationID").alias("location_id"), F.col(pickup).alias("pickup")) for df, pickup in feeds_read])
    return forecast.zone_demand_forecast(pickups)


def tip_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return models.tip_amount_model(run.fact(scale=2), run.dimensions())


def fare_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, tables_dir)
    return models.fare_amount_model(run.fact(scale=2), run.dimensions())
