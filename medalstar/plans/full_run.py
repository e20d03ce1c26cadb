"""The whole bronze-to-gold run with its two quality gates.

1. Count the values of both bronze tables, in one scan of each.
2. Check the bronze suite on the counts.  On failure, stop: nothing is written and tables
   of skipped steps keep their earlier contents.
3. Write the five dimensions, which the counts give, then the fact built from them.
4. Check the silver suite on the stored dimensions.  On failure, stop before gold.
5. Write both gold tables.

The tables are written side by side and take over their names together at the end, so
readers never meet a fact with another run's dimensions.  A rerun after an interrupted or
finished run leaves exactly one copy of each table.  A failed gate is an outcome, not an
error.  The result has one row per output table with its status and row count.

The gate reads counts that went through a shuffle, not metrics observed on the side: when
an executor is lost and its tasks run again, observed metrics would count their rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from medalstar.operators.quality import quality_gate
from medalstar.operators.shaping import resolve_column
from medalstar.operators.star import row_counts
from medalstar.plans import gold, suites
from medalstar.plans import taxi as T
from medalstar.plans.bronze import whole_month
from medalstar.plans.silver import Dimensions, bronze_counts, dimensions_of, fact_trips, store_dimensions
from medalstar.session import checkpoint_root
from medalstar.sources.tables import Release, TableStore

OUTPUT_TABLES = T.SILVER_TABLES[:5] + [T.FACT_TABLE] + T.GOLD_TABLES
STATUS_SCHEMA = "table_name string, status string, row_count bigint, outcome string"


def full_run(yellow: DataFrame, green: DataFrame, store: TableStore) -> DataFrame:
    """Run the gated build into ``store``; returns ``(table_name, status, row_count, outcome)``."""
    bronze, release, stored = {"yellow": yellow, "green": green}, Release(store), {}

    def write_silver() -> str:
        dims = store_dimensions(release, dimensions_of(counts))
        stored.update(dims.tables())
        stored[T.FACT_TABLE] = release.write(fact_trips(yellow, green, dims), T.FACT_TABLE)
        silver_gate, _ = quality_gate(suites.silver_verdict(dims), lambda: write_gold(dims, stored[T.FACT_TABLE]), "failed_silver")
        release.publish()
        return "success" if silver_gate == "passed" else silver_gate

    def write_gold(dims: Dimensions, fact: DataFrame) -> None:
        stored.update(
            release.write_all(
                {
                    T.GOLD_GENERAL_KPI: gold.gold_general_kpi(fact, dims.taxi, dims.date),
                    T.GOLD_MAP_ANALYSIS: gold.gold_map_analysis(fact, dims.taxi, dims.date, dims.location),
                }
            )
        )

    outcome = "failed_bronze"
    # A table that lacks a column fails its suite, and could not be counted.
    if all(resolve_column(df, c) for df in bronze.values() for c in T.BRONZE_REQUIRED):
        checkpoint_root(store.spark)
        counts = bronze_counts(bronze).checkpoint()
        bronze_gate, silver_outcome = quality_gate(suites.counted_bronze_verdict(counts, T.BRONZE_REQUIRED), write_silver, "failed_bronze")
        outcome = silver_outcome if bronze_gate == "passed" else bronze_gate
    found = dict(zip(stored, row_counts(list(stored.values()))))
    rows = [(name, "written" if name in found else "skipped", found.get(name), outcome) for name in OUTPUT_TABLES]
    return store.spark.createDataFrame(rows, STATUS_SCHEMA)


def month_to_gold(raw_yellow: DataFrame, raw_green: DataFrame, store: TableStore) -> DataFrame:
    """Land both raw files as bronze tables, then run the gated build on them.

    The result is that of ``full_run`` with a row for each bronze table before it.
    """
    landed = store.write_all(whole_month(raw_yellow, raw_green))
    status = full_run(landed["yellow"], landed["green"], store)
    outcome = status.first()["outcome"]
    rows = [(name, "written", count, outcome) for name, count in zip(landed, row_counts(list(landed.values())))]
    return store.spark.createDataFrame(rows, STATUS_SCHEMA).unionByName(status)
