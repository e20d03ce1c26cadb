"""Zone-level analytics over complete trips: trip graph, demand rhythms."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalstar.operators.graph import connected_components, weighted_pagerank
from medalstar.plans.context import materialize

HOURS_OF_WEEK = 7 * 24
ZONES_PER_TASK = 10_000


def zone_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every pickup or drop-off zone) and weighted edges (trips per zone pair).

    The edge list is aggregated from the trips with a map-side combine, so its size is
    bounded by the number of zone pairs, not by the number of trips.
    """
    edges = materialize(
        trips.groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")).agg(
            F.count(F.lit(1)).cast("double").alias("weight")
        )
    )
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    return nodes, edges


def zone_pagerank(trips: DataFrame) -> DataFrame:
    nodes, edges = zone_graph(trips)
    return weighted_pagerank(nodes, edges).select(F.col("id").alias("locationid"), "pagerank")


def zone_connected_components(trips: DataFrame) -> DataFrame:
    nodes, edges = zone_graph(trips)
    return connected_components(nodes, edges).select(F.col("id").alias("locationid"), F.col("component").alias("component_id"))


def hour_of_week(ts: str, day: str | None = None) -> Column:
    """0 for Sunday 00:00-00:59 up to 167 for Saturday 23:00-23:59, on the weekday of ``day`` if given."""
    return ((F.dayofweek(day or ts) - 1) * 24 + F.hour(ts)).cast("int")


# Starts tried for the clusters; the best fit is kept.
STARTS = 8


def zone_demand_clusters(trips: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by their share of trips in each of the 168 hours of the week.

    One row per pickup zone: ``(pickup_location_id, trips, cluster)``.  Each zone's
    profile is built from at most 168 (hour, trips) pairs, so its size does not depend
    on the number of trips.  The profiles are split by k-means with squared Euclidean
    distance, in which a zone weighs as much as it has trips.  With ``k`` distinct profiles
    or fewer, each is a cluster of its own.
    """
    counts = trips.groupBy("pickup_location_id", hour_of_week("pickup_datetime", "full_date").alias("how")).agg(F.count(F.lit(1)).alias("n"))
    per_zone = counts.groupBy("pickup_location_id").agg(
        F.map_from_entries(F.collect_list(F.struct("how", "n"))).alias("by_hour"), F.sum("n").alias("trips")
    )
    hours = F.sequence(F.lit(0), F.lit(HOURS_OF_WEEK - 1))
    shares = F.transform(hours, lambda h: F.coalesce(F.element_at("by_hour", h), F.lit(0)) / F.col("trips"))
    profiles = materialize(per_zone.select("pickup_location_id", "trips", shares.alias("shares")))
    distinct = profiles.select("shares").distinct()
    if distinct.count() <= k:
        numbered = distinct.withColumn("cluster", F.row_number().over(Window.orderBy("shares")) - 1)
        return profiles.join(numbered, "shares").select("pickup_location_id", "trips", "cluster")
    points = profiles.select("pickup_location_id", "trips", F.col("trips").cast("double").alias("weight"), array_to_vector("shares").alias("features"))
    points = points.coalesce(1 + points.count() // ZONES_PER_TASK).cache()
    means = KMeans(k=k, maxIter=300, tol=0.0, featuresCol="features", predictionCol="cluster", weightCol="weight")
    fits = [means.copy({means.seed: seed + i}).fit(points) for i in range(STARTS)]
    full = [fit for fit in fits if len(fit.summary.clusterSizes) == k and min(fit.summary.clusterSizes) > 0]
    if not full:
        raise RuntimeError(f"no start gave {k} clusters with zones in each")
    best = min(full, key=lambda fit: fit.summary.trainingCost)
    return best.transform(points).select("pickup_location_id", "trips", F.col("cluster").cast("int").alias("cluster"))
