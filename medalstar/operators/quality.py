"""Data-quality checks evaluated as Spark aggregates.

A check names a table, a metric, an optional column and a threshold.  All checks on
one table are evaluated by a single aggregation (one scan); the one-row result is then
unpivoted into one result row per check:

    dataset, metric, column_name, name, value, threshold, passed

Metric rules:

* ``schema`` – passes when every required column exists (names compared without case;
  extra columns allowed).  Needs no scan; value and threshold are NULL.
* ``missing_percent`` – 100 x NULL rows / all rows.
* ``invalid_percent`` – 100 x non-null rows outside ``valid_values`` / all rows; NULL is
  never invalid.

An empty table scores 0.  Values are compared with the threshold unrounded, on exact
counts.  A check on an absent column gives value NULL and fails; it does not raise.
A verdict counts failed checks: status ``success`` when none failed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from medalstar.operators.sets import union_all
from medalstar.operators.sqltext import ident, literal, typed

SCHEMA = "schema"
MISSING_PERCENT = "missing_percent"
INVALID_PERCENT = "invalid_percent"
COMPARISONS = ("<", "=", "<=", ">", ">=")

RESULT_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("metric", StringType()),
        StructField("column_name", StringType()),
        StructField("name", StringType()),
        StructField("value", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("passed", BooleanType()),
        StructField("rule_id", LongType()),
        StructField("suite", StringType()),
    ]
)

VERDICT_SCHEMA = "test string, status string, result bigint"

T_co = TypeVar("T_co")


@dataclass(frozen=True)
class Check:
    """One declared check on one table."""

    dataset: str
    metric: str
    column: str | None = None
    comparison: str | None = None
    threshold: float | None = None
    valid_values: tuple | None = None
    required_columns: tuple[str, ...] = field(default_factory=tuple)
    name: str | None = None
    rule_id: int | None = None
    suite: str | None = None

    def __post_init__(self) -> None:
        if self.metric not in (SCHEMA, MISSING_PERCENT, INVALID_PERCENT):
            raise ValueError(f"unknown metric {self.metric!r}")
        if self.metric != SCHEMA and self.comparison not in COMPARISONS:
            raise ValueError(f"unknown comparison {self.comparison!r}")


def required_columns(
    dataset: str, cols: Sequence[str], name: str | None = None, rule_id: int | None = None, suite: str | None = None
) -> Check:
    return Check(dataset, SCHEMA, required_columns=tuple(cols), name=name, rule_id=rule_id, suite=suite)


def missing_percent(
    dataset: str,
    col: str,
    comparison: str,
    threshold: float,
    name: str | None = None,
    rule_id: int | None = None,
    suite: str | None = None,
) -> Check:
    return Check(dataset, MISSING_PERCENT, col, comparison, float(threshold), name=name, rule_id=rule_id, suite=suite)


def invalid_percent(
    dataset: str,
    col: str,
    valid_values: Iterable,
    comparison: str,
    threshold: float,
    name: str | None = None,
    rule_id: int | None = None,
    suite: str | None = None,
) -> Check:
    return Check(
        dataset,
        INVALID_PERCENT,
        col,
        comparison,
        float(threshold),
        tuple(valid_values),
        name=name,
        rule_id=rule_id,
        suite=suite,
    )


def _judge(counts: DataFrame, checks: Sequence[Check], columns: Mapping[str, str]) -> DataFrame:
    """One result row per check from one row of counts: ``__rows``, and ``__bad<i>`` of each check on a stored column."""
    rows: list[str] = []
    for i, chk in enumerate(checks):
        threshold = typed(chk.threshold, "DOUBLE")
        value, passed = "CAST(NULL AS DOUBLE)", "FALSE"
        if chk.metric == SCHEMA:
            passed = literal(all(c.lower() in columns for c in chk.required_columns))
        elif chk.column and chk.column.lower() in columns:
            value = f"CASE WHEN __rows = 0 THEN 0.0D ELSE __bad{i} * 100.0D / __rows END"
            # Compare exact counts: 100 x bad  <op>  threshold x rows.
            op = chk.comparison
            passed = f"CASE WHEN __rows = 0 THEN 0.0D {op} {threshold} ELSE __bad{i} * 100 {op} {threshold} * __rows END"
        column_name = chk.column.lower() if chk.column else None
        rows.append(
            "named_struct("
            f"'dataset', {typed(chk.dataset, 'STRING')}, 'metric', {typed(chk.metric, 'STRING')}, "
            f"'column_name', {typed(column_name, 'STRING')}, 'name', {typed(chk.name, 'STRING')}, "
            f"'value', CAST({value} AS DOUBLE), 'threshold', {threshold}, 'passed', CAST({passed} AS BOOLEAN), "
            f"'rule_id', {typed(chk.rule_id, 'BIGINT')}, 'suite', {typed(chk.suite, 'STRING')})"
        )
    return counts.selectExpr(f"inline(array({', '.join(rows)}))")


def _stored_names(columns: Sequence[str]) -> dict[str, str]:
    return {c.lower(): c for c in columns}


def check_thresholds(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks that all name the same table ``df``, in one scan.

    Returns one row per check, in the order given, with ``RESULT_SCHEMA``.  All
    metrics are counts in one aggregation; the one-row result is then unpivoted.
    """
    if not checks:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    columns, aggs = _stored_names(df.columns), ["count(1) AS __rows"]
    for i, chk in enumerate(checks):
        stored = columns.get(chk.column.lower()) if chk.column else None
        if stored is None:
            continue
        c = ident(stored)
        if chk.metric == MISSING_PERCENT:
            bad = f"{c} IS NULL"
        elif chk.valid_values:
            bad = f"{c} IS NOT NULL AND NOT {c} IN ({', '.join(literal(v) for v in chk.valid_values)})"
        else:
            bad = f"{c} IS NOT NULL"
        aggs.append(f"count_if({bad}) AS __bad{i}")
    return _judge(df.selectExpr(*aggs), checks, columns)


def check_counts(counts: DataFrame, checks: Sequence[Check], columns: Sequence[str]) -> DataFrame:
    """The results of ``check_thresholds`` from a table's value counts, without reading the table.

    ``counts`` comes from ``profiling.value_counts``, which must have watched every column that
    a check calls missing and counted the values of every one that it calls invalid.  Counts
    of several parts of a table, stacked, give the results of the whole table.  ``columns``
    are the table's own.
    """
    names, aggs = _stored_names(columns), ["coalesce(sum(rows) FILTER (WHERE column_name IS NULL), 0) AS __rows"]
    for i, chk in enumerate(checks):
        if chk.metric == SCHEMA or chk.column.lower() not in names:
            continue
        name = literal(chk.column.lower())
        if chk.metric == MISSING_PERCENT:
            bad = f"column_name IS NULL AND array_contains(split(value, ','), {name})"
        else:
            bad = f"column_name = {name} AND value IS NOT NULL"
            if chk.valid_values:
                bad += f" AND NOT value IN ({', '.join(literal(str(v)) for v in chk.valid_values)})"
        aggs.append(f"coalesce(sum(rows) FILTER (WHERE {bad}), 0) AS __bad{i}")
    return _judge(counts.selectExpr(*aggs), checks, names)


def check_each_dataset(datasets: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks over several tables; each table is judged on its own, in one scan.

    A check whose table is not given fails with value NULL.
    """
    parts = []
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        by_table.setdefault(chk.dataset, []).append(chk)
    for name, table_checks in by_table.items():
        df = datasets.get(name)
        if df is None:
            spark = next(iter(datasets.values())).sparkSession
            rows = [
                (c.dataset, c.metric, c.column.lower() if c.column else None, c.name, None, c.threshold, False, c.rule_id, c.suite)
                for c in table_checks
            ]
            parts.append(spark.createDataFrame(rows, RESULT_SCHEMA))
        else:
            parts.append(check_thresholds(df, table_checks))
    return union_all(parts)


def suite_verdict(test: str, results: DataFrame) -> DataFrame:
    """One row ``(test, status, result)``: result counts checks that did not pass."""
    failed = F.count_if(~F.coalesce(F.col("passed"), F.lit(False))).cast("bigint")
    return results.agg(failed.alias("result")).select(
        F.lit(test).alias("test"),
        F.when(F.col("result") == 0, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "result",
    )


def run_all_suites(test: str, suites: Sequence[Sequence[Check]], datasets: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Merge several suites into one scan per table; returns (results, verdict)."""
    merged = [chk for suite in suites for chk in suite]
    results = check_each_dataset(datasets, merged)
    return results, suite_verdict(test, results)


def gate_passes(verdict: DataFrame) -> bool:
    """Read a one-row verdict: True when its status is ``success``."""
    row = verdict.select("status").first()
    return row is not None and row["status"] == "success"


def quality_gate(verdict: DataFrame, write_next: Callable[[], T_co], failed_layer: str) -> tuple[str, T_co | None]:
    """Write the next layer only when the verdict passed.

    Returns ``("passed", write_next())`` after a passing verdict and
    ``(failed_layer, None)`` otherwise; a failed gate is an outcome, not an error.
    """
    if gate_passes(verdict):
        return "passed", write_next()
    return failed_layer, None


def checks_from_rules(rules: DataFrame) -> list[Check]:
    """Turn a table of declared rules into checks.

    Expected columns: rule_id, suite, dataset, metric, column_name, comparison,
    threshold, valid_values, required_columns, name.  The rule table is a small,
    bounded catalogue of declarations, read on the driver to plan the scans.
    """
    out = []
    for r in rules.orderBy("rule_id").collect():
        out.append(
            Check(
                dataset=r["dataset"],
                metric=r["metric"],
                column=r["column_name"],
                comparison=r["comparison"] if r["metric"] != SCHEMA else None,
                threshold=r["threshold"],
                valid_values=tuple(r["valid_values"]) if r["valid_values"] is not None else None,
                required_columns=tuple(r["required_columns"] or ()),
                name=r["name"],
                rule_id=r["rule_id"],
                suite=r["suite"],
            )
        )
    return out
