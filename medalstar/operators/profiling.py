"""First-look profiling: distinct values, latest time, shape, schema, NULL rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from medalstar.operators.sqltext import ident, literal, typed


def value_counts(df: DataFrame, values: Sequence[tuple[str, str]], watched: Sequence[str] = ()) -> DataFrame:
    """Count the values of several columns, and the NULLs of more, in one scan.

    ``values`` pairs names with the SQL expressions counted under them; expressions that share
    a name are counted together.  Returns ``(column_name, value,
    rows)``, values as text and NULL as a value like others.  Rows with no ``column_name`` count
    the table's rows by which of the ``watched`` columns are NULL in them: ``value`` lists
    their names, in lower case and with commas between.  Counts of a table's parts can be stacked and summed.
    """
    gaps = ", ".join(f"IF({ident(c)} IS NULL, {literal(c.lower())}, NULL)" for c in watched) or "CAST(NULL AS STRING)"
    entries = [f"named_struct('column_name', CAST(NULL AS STRING), 'value', concat_ws(',', {gaps}))"]
    entries += [f"named_struct('column_name', {literal(name)}, 'value', CAST({value} AS STRING))" for name, value in values]
    return df.selectExpr(f"inline(array({', '.join(entries)}))").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(counts: DataFrame, name: str, kind: str = "string", keep_null: bool = True) -> DataFrame:
    """The distinct values that ``value_counts`` found under ``name``, as a column of that name; NULL is one of them."""
    found = counts.where(F.col("column_name") == name)
    found = found if keep_null else found.where("value IS NOT NULL")
    return found.select(F.col("value").cast(kind).alias(name)).distinct()


def latest_timestamp(df: DataFrame, col: str, alias: str = "latest") -> DataFrame:
    """One row: the largest value of ``col``; NULLs are ignored."""
    return df.agg(F.max(col).alias(alias))


def profile_shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """One row: row count (repeats included) and number of top-level columns."""
    cols = [F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("bigint").alias("column_count")]
    if name is not None:
        cols.insert(0, F.lit(name).alias("table_name"))
    return df.agg(*cols)


def profile_schema(spark: SparkSession, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Each table's columns as ``(dataset, position, column_name, data_type)``; reads no rows."""
    rows = [
        (name, pos, field.name, field.dataType.simpleString())
        for name, df in datasets.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = StructType(
        [
            StructField("dataset", StringType()),
            StructField("position", LongType()),
            StructField("column_name", StringType()),
            StructField("data_type", StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def null_profile(df: DataFrame, dataset: str, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """NULL counts and rates of columns in one scan, optionally per group.

    Returns ``(dataset, *by, column_name, rows, null_rows, missing_percent)``.  The
    counts come from one aggregation (partial on the map side); the per-column rows are
    then unpivoted from that small result.  NaN is not NULL.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.expr(f"count_if({ident(c)} IS NULL) AS __null_{i}") for i, c in enumerate(cols)]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    pairs = ", ".join(f"named_struct('column_name', {literal(c)}, 'null_rows', __null_{i})" for i, c in enumerate(cols))
    keys = [ident(k) for k in by]
    return grouped.selectExpr(*keys, "__rows", f"inline(array({pairs}))").selectExpr(
        f"{typed(dataset, 'STRING')} AS dataset",
        *keys,
        "column_name",
        "CAST(__rows AS BIGINT) AS rows",
        "CAST(null_rows AS BIGINT) AS null_rows",
        "CAST(CASE WHEN __rows = 0 THEN 0.0D ELSE null_rows * 100.0D / __rows END AS DOUBLE) AS missing_percent",
    )
