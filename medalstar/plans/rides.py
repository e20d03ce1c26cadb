"""Reports over the single rides of both raw trip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from medalstar.operators.sets import union_all
from medalstar.operators.shaping import rename_columns
from medalstar.operators.star import small_side
from medalstar.plans import taxi as T

CENTS = DecimalType(38, 2)
HOUR = 3_600_000_000
SHARING_MINUTES = 5


def _rides(yellow: DataFrame, green: DataFrame) -> dict[str, DataFrame]:
    """Both raw files with the same timestamp names, without refunds; repeats are still there."""
    tables = {T.YELLOW: yellow, T.GREEN: rename_columns(green, T.GREEN_TIMESTAMPS)}
    return {taxi: df.where("coalesce(fare_amount, 0) >= 0") for taxi, df in tables.items()}


def _micros(time: Column | str) -> Column:
    """A time without a zone as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def trips_under_way(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Per taxi type and clock hour: the hours that trips were under way, and the most at one moment.

    Trips become events, one up and one down, which are summed per moment before anything is
    put in order.  How many trips an hour begins with comes from the hours' sums, so only the
    moments of one hour are ever sorted together, and a trip of many days costs no more than
    the hours it is reported in.
    """
    trips = union_all([
        df.distinct().select(F.lit(taxi).alias("taxi"), _micros(T.PICKUP).alias("start"), _micros(T.DROPOFF).alias("end"))
        for taxi, df in _rides(yellow, green).items()
    ]).where("end > start")
    # Each hour has a moment of its own at its start, where trips from before go on.
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    events = trips.select("taxi", F.inline(ends)).groupBy("taxi", "at").agg(F.sum("change").alias("change"))
    hour = F.expr(f"at - pmod(at, {HOUR}L)")
    starts = events.select("taxi", hour.alias("at"), F.lit(0).cast("long").alias("change")).distinct()
    moments = events.unionByName(starts).groupBy("taxi", "at").agg(F.sum("change").alias("change")).withColumn("hour", hour)

    running = F.sum("change").over(Window.partitionBy("taxi", "hour").orderBy("at"))
    hours = moments.withColumn("running", running).groupBy("taxi", "hour").agg(
        F.sum("change").alias("change"),
        F.max("running").alias("top"),
        F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at"))).alias("busy"),
    )
    in_order = Window.partitionBy("taxi").orderBy("hour")
    hours = hours.withColumns({
        "before": F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "next": F.lead("hour").over(in_order),
    })
    reported = hours.select("taxi", "hour", (F.col("before") * HOUR + F.col("busy")).alias("busy"), (F.col("before") + F.col("top")).alias("peak_trips"))
    # Hours in which nobody got in or out, but trips went on.
    after = F.col("before") + F.col("change")
    quiet = hours.where((after > 0) & (F.col("next") > F.col("hour") + HOUR)).select(
        "taxi", F.explode(F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR))).alias("hour"), (after * HOUR).alias("busy"), after.alias("peak_trips")
    )
    return reported.unionByName(quiet).where("busy > 0").select(
        "taxi", _time(F.col("hour")).alias("hour_start"), (F.col("busy") / HOUR).alias("busy_hours"), "peak_trips"
    )


ROUTE = ["pickup_location_id", "dropoff_location_id", "ratecode_id"]


def overcharged_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Trips whose fare is far above the usual one of their route, both zones and the rate code.

    Quartiles come from the number of trips at each fare, so no route's trips are sorted.  Only
    trips above their route's limit are then told apart from their copies.
    """
    def priced(taxi: str, df: DataFrame, *more: str) -> DataFrame:
        return df.select(
            F.lit(taxi).alias("taxi"), F.col(T.PICKUP).alias("pickup_datetime"), F.col(T.DROPOFF).alias("dropoff_datetime"),
            F.col("PULocationID").cast("long").alias(ROUTE[0]), F.col("DOLocationID").cast("long").alias(ROUTE[1]), F.col("RatecodeID").cast("long").alias(ROUTE[2]),
            "trip_distance", F.col("fare_amount").cast(CENTS).alias("fare_amount"), *more,
        )

    rides = _rides(yellow, green)
    fares = union_all([priced(taxi, df.distinct()) for taxi, df in rides.items()]).groupBy(*ROUTE, "fare_amount").agg(F.count("*").alias("n"))
    fares = fares.where("fare_amount IS NOT NULL")
    route = Window.partitionBy(*ROUTE)
    fares = fares.withColumns({"upto": F.sum("n").over(route.orderBy("fare_amount")), "all": F.sum("n").over(route)})
    quartiles = [F.min(F.when(F.col("upto") * 4 >= F.col("all") * k, F.col("fare_amount"))).alias(f"q{k}") for k in (1, 2, 3)]
    usual = fares.groupBy(*ROUTE).agg(F.max("all").alias("route_trips"), *quartiles)
    usual = usual.select(*[F.col(c).alias(f"of_{c}") for c in ROUTE], "route_trips", F.col("q2").alias("usual_fare"), (F.col("q3") + 3 * (F.col("q3") - F.col("q1"))).alias("limit"))
    usual = small_side(usual.checkpoint())

    found = []
    for taxi, df in rides.items():
        keys = [F.col(raw).cast("long").eqNullSafe(F.col(f"of_{c}")) for raw, c in zip(("PULocationID", "DOLocationID", "RatecodeID"), ROUTE)]
        dear = df.join(usual, keys[0] & keys[1] & keys[2] & (F.col("fare_amount").cast(CENTS) > F.col("limit")))
        found.append(priced(taxi, dear.select(*df.columns, "usual_fare", "route_trips").distinct(), "usual_fare", "route_trips"))
    return union_all(found)


def shared_ride_potential(yellow: DataFrame, green: DataFrame, minutes: int = SHARING_MINUTES) -> DataFrame:
    """Per pickup and drop-off zone, how many pairs of trips could have shared a cab.

    Two trips of one or two passengers can share when they start at most ``minutes`` apart.  In
    a run of trips where each starts soon after the one before, pairing neighbours leaves at
    most one alone, and no pair can span two runs; so the best number of pairs is half of each
    run.  Trips are counted per moment first.
    """
    trips = union_all([
        df.where("passenger_count IN (1, 2)").distinct().select(
            F.col("PULocationID").cast("long").alias(ROUTE[0]), F.col("DOLocationID").cast("long").alias(ROUTE[1]), _micros(T.PICKUP).alias("at")
        )
        for df in _rides(yellow, green).values()
    ])
    zones = ROUTE[:2]
    moments = trips.groupBy(*zones, "at").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(*zones).orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(in_order) > minutes * 60_000_000, F.lit(True)).cast("int")
    runs = moments.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order)).groupBy(*zones, "run").agg(F.sum("n").alias("n"))
    return runs.groupBy(*zones).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("shared_pairs"))
