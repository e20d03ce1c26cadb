"""Sketch-based reports stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from medalstar.plans import jobs
from medalstar.plans.context import Run


def test_distinct_zones_within_five_percent(spark, sf001):
    run = Run(spark, sf001)
    dims = run.dimensions()
    exact = run.fact().join(dims.date, "date_id").groupBy("full_date").agg(F.countDistinct("pickup_location_id").alias("exact"))
    got = jobs.approx_distinct_zones_per_day(spark, sf001).join(exact, "full_date", "full_outer").collect()
    assert got
    for r in got:
        assert r["distinct_zones"] is not None and r["exact"] is not None
        assert abs(r["distinct_zones"] - r["exact"]) <= 0.05 * r["exact"]


def test_fare_quantiles_within_one_percent_of_rank(spark, sf001):
    run = Run(spark, sf001)
    fact = run.fact(scale=2).join(run.dimensions().taxi, "taxi_id")
    for r in jobs.approx_fare_quantiles(spark, sf001).collect():
        fares = sorted(float(x["fare_amount"]) for x in fact.where(F.col("taxi") == r["taxi"]).select("fare_amount").collect())
        n = len(fares)
        for q, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = sum(1 for f in fares if f < value)
            hi = sum(1 for f in fares if f <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
