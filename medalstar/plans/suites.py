"""The bronze and silver check suites of the trip build, and the declared-rule runner."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.operators.quality import (
    Check,
    check_counts,
    check_each_dataset,
    checks_from_rules,
    invalid_percent,
    missing_percent,
    required_columns,
    run_all_suites,
    suite_verdict,
)
from medalstar.operators.sets import union_all
from medalstar.plans import taxi as T
from medalstar.plans.silver import Dimensions

BRONZE_TEST = "check_bronze"
SILVER_TEST = "check_silver"
ALL_TEST = "check_all"

# Columns of the per-check report.
CHECK_COLUMNS = ["dataset", "metric", "column_name", "value", "threshold", "passed"]


def bronze_suite(tables: tuple[str, ...] = ("green", "yellow")) -> list[Check]:
    """Per bronze table: the 20 required columns exist, and each is under 10% NULL."""
    checks = []
    for table in tables:
        checks.append(required_columns(table, T.BRONZE_REQUIRED, name=f"{table} carries every required column", suite="bronze"))
        for col in T.BRONZE_REQUIRED:
            checks.append(
                missing_percent(table, col, "<", T.BRONZE_MISSING_LIMIT, name=f"{table}.{col} is less than ten percent empty", suite="bronze")
            )
    return checks


# Dimension columns that must hold no NULL, per dimension table.
SILVER_NOT_NULL = [
    (T.DIM_TAXI, ["taxi_id", "taxi"]),
    (T.DIM_PASSENGER_COUNT, ["passenger_count_id", "passenger_count"]),
    (T.DIM_DATE, ["date_id", "full_date"]),
    (T.DIM_PAYMENT_TYPE, ["payment_type", "name"]),
    (T.DIM_LOCATION, ["locationid", "zonename", "borough", "servicezone", "affluencerating"]),
]
MONTHS = tuple(range(1, 13))
DAYS_OF_MONTH = tuple(range(1, 32))


def silver_suite() -> list[Check]:
    """13 no-NULL checks on the dimensions, and valid month and day of ``silver_dim_date``."""
    checks = []
    for table, cols in SILVER_NOT_NULL:
        for col in cols:
            checks.append(missing_percent(table, col, "=", 0, name=f"{table}.{col} has no empty value", suite="silver"))
    checks.append(invalid_percent(T.DIM_DATE, "month", MONTHS, "=", 0, name=f"{T.DIM_DATE}.month is a calendar month", suite="silver"))
    checks.append(invalid_percent(T.DIM_DATE, "day", DAYS_OF_MONTH, "=", 0, name=f"{T.DIM_DATE}.day is a day of the month", suite="silver"))
    return checks


def bronze_results(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """The 42 bronze results, one scan per bronze table."""
    return check_each_dataset({"yellow": yellow, "green": green}, bronze_suite())


def silver_results(dims: Dimensions) -> DataFrame:
    """The 15 silver results, one scan per dimension."""
    return check_each_dataset(dims.tables(), silver_suite())


def bronze_verdict(yellow: DataFrame, green: DataFrame) -> DataFrame:
    return suite_verdict(BRONZE_TEST, bronze_results(yellow, green))


def counted_bronze_results(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The 42 bronze results from value counts (see ``silver.bronze_counts``) of tables with these ``columns``.

    Counts of several deliveries, stacked, give the results of all their rows together.
    """
    suite = bronze_suite()
    return union_all([check_counts(counts.where(F.col("dataset") == name), [c for c in suite if c.dataset == name], columns) for name in ("green", "yellow")])


def counted_bronze_verdict(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return suite_verdict(BRONZE_TEST, counted_bronze_results(counts, columns))


def silver_verdict(dims: Dimensions) -> DataFrame:
    return suite_verdict(SILVER_TEST, silver_results(dims))


def all_suites_verdict(yellow: DataFrame, green: DataFrame, dims: Dimensions) -> DataFrame:
    """Bronze and silver checks in one evaluation (one scan per table), one verdict."""
    datasets: dict[str, DataFrame] = {"yellow": yellow, "green": green, **dims.tables()}
    return run_all_suites(ALL_TEST, [bronze_suite(), silver_suite()], datasets)[1]


def rule_results(rules: DataFrame, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every declared rule against the table it names; one row per rule."""
    results = check_each_dataset(datasets, checks_from_rules(rules))
    return results.select("rule_id", "suite", "dataset", "value", "passed")

