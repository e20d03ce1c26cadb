"""Incremental monitors and builds over the bronze tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalstar.functions import sum_components, to_day
from medalstar.operators.sets import union_all
from medalstar.operators.shaping import all_present
from medalstar.operators.star import lookup_left, small_sides
from medalstar.plans import taxi as T
from medalstar.plans.silver import Dimensions, conformed_trips, fact_columns
from medalstar.sources.tables import TableStore
from medalstar.streaming.runner import (
    latest_updates,
    newest_version,
    run_until_caught_up,
    stable_keys,
    stream_folders,
    stream_table,
    write_updates,
)

BRONZE = ("yellow", "green")


def bronze_streams(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    return {name: stream_table(spark, folder, name, max_files_per_trigger) for name in BRONZE}


# --- NULL rates ---------------------------------------------------------------------

def missing_rates(spark: SparkSession, folder: str, store: TableStore, sink: str = "stream_bronze_missing_rates",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running NULL counts of every bronze column; the sink always holds the totals so far.

    The aggregation state is two rows (one per table), so the complete result is
    rewritten after each micro-batch.
    """
    streams = bronze_streams(spark, folder, max_files_per_trigger)
    tagged = union_all([df.select(F.lit(name).alias("dataset"), *T.BRONZE_COLUMNS) for name, df in streams.items()])
    counts = tagged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in T.BRONZE_COLUMNS],
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_rows")) for c in T.BRONZE_COLUMNS])
        long = batch.select("dataset", "rows", F.inline(pairs))
        pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("null_rows") * 100.0 / F.col("rows"))
        totals = long.select("dataset", "column_name", "rows", "null_rows", pct.alias("missing_percent"))
        totals.write.mode("overwrite").parquet(f"{where.output}/version={batch_id}")

    where = stream_folders(store, sink, folder)
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    run_until_caught_up(writer, where.progress)
    return newest_version(store, where.output)[1]


# --- daily KPI ----------------------------------------------------------------------

def complete_trip_stream(streams: dict[str, DataFrame], scale: int = 0) -> DataFrame:
    """Complete bronze rows of all streams, with parsed amounts and the pickup day."""
    parts = [conformed_trips(df.where(all_present(T.FACT_REQUIRED)), scale) for df in streams.values()]
    return union_all(parts).withColumn("day", to_day(F.col("date")))


def daily_kpi(spark: SparkSession, folder: str, store: TableStore, sink: str = "stream_daily_kpi",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips and whole-unit revenue per day and taxi type, updated in place.

    Late trips for old days update those days whenever they arrive: the aggregation
    keeps running totals per (day, taxi) in its state and each micro-batch stores the
    totals it has changed.
    """
    trips = complete_trip_stream(bronze_streams(spark, folder, max_files_per_trigger))
    totals = trips.groupBy("day", "taxi").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(sum_components(T.FACT_AMOUNTS, 0)).cast("decimal(38,0)").alias("total_amount"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch.select("day", "taxi", "trips", "total_amount"), where.output, batch_id)

    where = stream_folders(store, sink, folder)
    writer = totals.writeStream.outputMode("update").foreachBatch(publish)
    run_until_caught_up(writer, where.progress)
    return latest_updates(store, ["day", "taxi"], where.output)


# --- exactly-once de-duplication -------------------------------------------------------

def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row; equal for two rows exactly if all their values are, NULL equal to NULL."""
    texts = [(F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string") for c, kind in df.dtypes]  # -0.0 is 0.0
    sized = [F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def dedup_rows(spark: SparkSession, folder: str, store: TableStore, sink: str = "stream_dedup_trips",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct bronze row on once, however far apart its copies arrive.

    Copies are recognised by a digest of all 21 columns and the table name (NULL equals
    NULL).  Without a watermark the state remembers the digest of every distinct row; on a
    cluster, use the RocksDB state store so that state lives on local disk rather than in
    memory.  The
    Parquet file sink commits each micro-batch once, so first copies are appended once
    across restarts.
    """
    streams = bronze_streams(spark, folder, max_files_per_trigger)
    tagged = union_all([df.select(F.lit(name).alias("dataset"), *T.BRONZE_COLUMNS) for name, df in streams.items()])
    firsts = tagged.withColumn("__row", row_digest(tagged)).dropDuplicates(["__row"]).drop("__row")
    where = stream_folders(store, sink, folder)
    writer = firsts.writeStream.outputMode("append").format("parquet").option("path", where.output)
    run_until_caught_up(writer, where.progress)
    return spark.read.parquet(where.output)


# --- 15-minute pickup demand ------------------------------------------------------------

def pickup_demand(spark: SparkSession, folder: str, store: TableStore, sink: str = "stream_pickup_demand_15min",
                  minutes: int = 15, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips per pickup zone in fixed pickup-time windows, late rows included."""
    streams = bronze_streams(spark, folder, max_files_per_trigger)
    pickups = union_all([df.select(T.PICKUP, "pulocationid") for df in streams.values()])
    pickups = pickups.where(F.col(T.PICKUP).isNotNull() & F.col("pulocationid").isNotNull())
    counts = pickups.groupBy(F.window(T.PICKUP, f"{minutes} minutes").start.alias("window_start"), "pulocationid").agg(
        F.count(F.lit(1)).alias("trips")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_updates(batch, where.output, batch_id)

    where = stream_folders(store, sink, folder)
    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    run_until_caught_up(writer, where.progress)
    return latest_updates(store, ["window_start", "pulocationid"], where.output)


# --- fact append ---------------------------------------------------------------------

FACT_COLUMNS = [
    "vendor_id", "ratecode_id", "store_and_fwd_flag", "date_id", "taxi_id", "pickup_location_id",
    "dropoff_location_id", "payment_type", "passenger_count_id", "trip_distance", "pickup_datetime",
    "dropoff_datetime", *T.FACT_AMOUNTS, "total_amount",
]


def fact_append(spark: SparkSession, folder: str, store: TableStore, dims: Dimensions, sink: str = "stream_fact_append",
                pending: str = "stream_fact_append_pending", scale: int = 0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append fact rows for newly arrived complete trips, keyed by stored dimensions.

    The keys are the job's own and never change: they are kept beside its output, and
    values new in ``dims`` get the next free keys.  Each micro-batch looks its trips up in
    them (broadcast after a size check).  Trips whose day, taxi type or passenger count has no key yet are
    appended to ``pending`` for the next full rebuild, so no trip is lost and no key
    is renumbered.  Every micro-batch writes its own part of both tables, replacing
    that part if the batch is run again after a failure: exactly once per batch.
    """
    trips = complete_trip_stream(bronze_streams(spark, folder, max_files_per_trigger), scale)
    where = stream_folders(store, sink, folder)
    keyed_dims = {"date": "date_id", "taxi": "taxi_id", "passenger_count": "passenger_count_id"}
    date_dim, taxi_dim, count_dim = small_sides(
        [stable_keys(store, getattr(dims, name), key, f"{where.keys}/{name}") for name, key in keyed_dims.items()]
    )
    fact_path, pending_path = where.output, stream_folders(store, pending, folder).output

    def publish(batch: DataFrame, batch_id: int) -> None:
        keyed = lookup_left(batch, date_dim, {"day": "full_date"}, {"date_id": "date_id"}, size_checked=True)
        keyed = lookup_left(keyed, taxi_dim, {"taxi": "taxi"}, {"taxi_id": "taxi_id"}, size_checked=True)
        keyed = lookup_left(keyed, count_dim, {"passenger_count": "passenger_count"}, {"passenger_count_id": "passenger_count_id"}, size_checked=True)
        keyed = keyed.select(*fact_columns(scale), "date", "taxi", "passenger_count").persist()
        has_keys = all_present(["date_id", "taxi_id", "passenger_count_id"])
        keyed.where(has_keys).select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{fact_path}/batch={batch_id}")
        keyed.where(~has_keys).write.mode("overwrite").parquet(f"{pending_path}/batch={batch_id}")
        keyed.unpersist()

    writer = trips.writeStream.foreachBatch(publish)
    run_until_caught_up(writer, where.progress)
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


# --- trips that stored dimensions cannot key -----------------------------------------------

def missing_dimensions(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Complete bronze rows with a value that ``dims`` lack, and the names of those dimensions."""
    date, taxi, location, payment_type, passenger_count = small_sides(
        [dims.date, dims.taxi, dims.location, dims.payment_type, dims.passenger_count]
    )
    lookups = [
        ("date", date, "__day", "full_date"),
        ("taxi", taxi, "taxi", "taxi"),
        ("location", location, "pulocationid", "locationid"),
        ("location", location, "dolocationid", "locationid"),
        ("payment_type", payment_type, "payment_type", "payment_type"),
        ("passenger_count", passenger_count, "passenger_count", "passenger_count"),
    ]
    found = rows.where(all_present(T.FACT_REQUIRED)).withColumn("__day", to_day("date"))
    for i, (_, dim, column, key) in enumerate(lookups):
        found = lookup_left(found, dim, {column: key}, {key: f"__found{i}"}, size_checked=True)
    lacking = F.array_distinct(F.array_compact(F.array(*[F.when(F.col(f"__found{i}").isNull(), F.lit(name)) for i, (name, *_) in enumerate(lookups)])))
    return found.select("dataset", *T.BRONZE_COLUMNS, lacking.alias("missing_dimensions")).where(F.size("missing_dimensions") > 0)


def pending_trips(spark: SparkSession, folder: str, store: TableStore, dims: Dimensions, sink: str = "stream_fact_pending",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The trips that have arrived so far and that ``dims``, the stored dimensions, cannot key.

    Arriving trips without a key are set aside once each, also across restarts.  Those set
    aside are held against ``dims`` again when they are read, so after a full rebuild, whose
    fact and dimensions take them in, none is pending.
    """
    streams = bronze_streams(spark, folder, max_files_per_trigger)
    tagged = union_all([df.select(F.lit(name).alias("dataset"), *T.BRONZE_COLUMNS) for name, df in streams.items()])
    where = stream_folders(store, sink, folder)
    writer = missing_dimensions(tagged, dims).writeStream.outputMode("append").format("parquet").option("path", where.output)
    run_until_caught_up(writer, where.progress)
    return missing_dimensions(spark.read.parquet(where.output), dims)
