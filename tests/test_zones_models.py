"""Zone graph and models, checked against brute force and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from medalstar.operators.graph import connected_components, weighted_pagerank
from medalstar.plans import jobs
from medalstar.plans.context import Run


def _dense_pagerank(nodes, edges, d=0.85, iterations=1000):
    index = {v: i for i, v in enumerate(sorted(nodes))}
    n = len(index)
    w = np.zeros((n, n))
    for s, t, weight in edges:
        w[index[s], index[t]] += weight
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iterations):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = (1 - d) / n + d * (flow + dangling / n)
    return {v: r[i] for v, i in index.items()}


def test_pagerank_matches_dense_power_iteration(spark):
    # A small made-up graph with a self-loop, a dangling node (4) and parallel weights.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (3, 4, 1.0), (5, 1, 1.0)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    nodes = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
    got = {r["id"]: r["pagerank"] for r in weighted_pagerank(nodes, e).collect()}
    want = _dense_pagerank({1, 2, 3, 4, 5}, edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_zone_pagerank_on_the_fact(spark, sf001):
    run = Run(spark, sf001)
    flows = run.fact().groupBy("pickup_location_id", "dropoff_location_id").count().collect()
    edges = [(r[0], r[1], float(r[2])) for r in flows]
    nodes = {e[0] for e in edges} | {e[1] for e in edges}
    got = {r["locationid"]: r["pagerank"] for r in jobs.zone_pagerank(spark, sf001).collect()}
    want = _dense_pagerank(nodes, edges)
    assert set(got) == nodes
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8


def test_components_of_a_made_up_graph(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (7, 8), (4, 4)], "src bigint, dst bigint")
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 8: 7, 4: 4}


def _rmse_ratio(spark, sf001, scored, label, prediction, rows):
    train_mean = rows.where(F.col("full_date") <= F.lit("2024-01-24")).agg(F.avg(F.col(label).cast("double"))).first()[0]
    stats = scored.agg(
        F.sqrt(F.avg((F.col(prediction) - F.col(label).cast("double")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col(label).cast("double")) ** 2)).alias("mean"),
    ).first()
    return stats["model"] / stats["mean"]


def test_tip_model_beats_the_mean_on_the_last_week(spark, sf001):
    run = Run(spark, sf001)
    rows = run.fact(scale=2).where("payment_type = 1").join(run.dimensions().date, "date_id")
    scored = jobs.tip_amount_model(spark, sf001)
    assert scored.count() == rows.where(F.col("full_date") >= F.lit("2024-01-25")).count()
    assert _rmse_ratio(spark, sf001, scored, "tip_amount", "predicted_tip", rows) <= 0.8


def test_fare_model_beats_the_mean_on_the_last_week(spark, sf001):
    run = Run(spark, sf001)
    rows = run.fact(scale=2).where("fare_amount >= 0").join(run.dimensions().date, "date_id")
    scored = jobs.fare_amount_model(spark, sf001)
    assert scored.count() == rows.where(F.col("full_date") >= F.lit("2024-01-25")).count()
    assert _rmse_ratio(spark, sf001, scored, "fare_amount", "predicted_fare", rows) <= 0.6
