"""The physical plans have the shape the build relies on at scale."""

from medalstar.plans import gold, jobs, suites
from medalstar.plans.context import Run
from medalstar.plans.silver import bronze_counts, dimensions_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_is_map_only_with_broadcast_lookups(spark, sf001):
    run = Run(spark, sf001)
    plan = _plan(run.fact())
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 3
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_scan_pushes_null_filters(spark, sf001):
    text = Run(spark, sf001).fact()._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(vendorid)" in text


def test_checks_scan_each_table_once(spark, sf001):
    run = Run(spark, sf001)
    plan = _plan(suites.bronze_results(run.yellow, run.green))
    assert plan.count("FileScan parquet") == 2


def test_map_table_sends_the_taxi_types_to_every_task(spark, sf001):
    matched = _plan(jobs.gold_map_analysis_matched(spark, sf001))
    assert "NestedLoopJoin" not in matched and "CartesianProduct" not in matched
    run = Run(spark, sf001)
    dims = run.dimensions()
    paired = _plan(gold.gold_map_analysis(run.fact(), dims.taxi, dims.date, dims.location))
    assert paired.count("BroadcastNestedLoopJoin") == 1 and "CartesianProduct" not in paired


def test_gate_and_dimensions_share_one_scan_of_each_table(spark, sf001):
    run = Run(spark, sf001)
    counts = bronze_counts({"yellow": run.yellow, "green": run.green})
    assert _plan(counts).count("FileScan parquet") == 2
    stored = counts.checkpoint()
    for plan in (suites.counted_bronze_verdict(stored, run.yellow.columns), *dimensions_of(stored).tables().values()):
        assert "FileScan" not in _plan(plan)


def test_counted_results_equal_those_of_a_full_scan(spark, sf001, odd):
    """Also when the tables arrive in parts whose counts are stacked."""
    for folder in (sf001, odd):
        run = Run(spark, folder)
        whole = suites.bronze_results(run.yellow, run.green)
        early = [df.where("date <= '2024-01-09'") for df in (run.yellow, run.green)]
        late = [df.where("date IS NULL OR date > '2024-01-09'") for df in (run.yellow, run.green)]
        parts = [bronze_counts({"yellow": y, "green": g}) for y, g in (early, late)]
        counted = suites.counted_bronze_results(parts[0].unionByName(parts[1]), run.yellow.columns)
        assert whole.count() == 42 and sorted(map(tuple, counted.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_daily_kpi_scans_each_table_once(spark, sf001):
    assert _plan(jobs.daily_kpi_by_taxi(spark, sf001)).count("FileScan parquet") == 2


def test_report_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.payment_mix(spark, sf001))
    assert "HashAggregate" in plan and "partial_" in plan
