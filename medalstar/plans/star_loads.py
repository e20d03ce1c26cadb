"""A star schema that takes in deliveries of bronze rows one by one.

Each delivery adds its own fact and gold rows and the dimension values that are new; rows
and keys that are in use stay as they are.  Both gates judge all that has been delivered:
the bronze suite from stored counts, to which only the delivery's own are added, so no
earlier row is read again.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.operators.ordering import sort_rows
from medalstar.operators.quality import gate_passes
from medalstar.operators.sets import union_all, union_distinct
from medalstar.operators.star import extend_keys
from medalstar.plans import gold, suites
from medalstar.plans import taxi as T
from medalstar.plans.silver import Dimensions, bronze_counts, dimensions_of, fact_trips
from medalstar.session import checkpoint_root
from medalstar.sources.loads import Load, LoadedTables

COUNTS = "bronze_counts"
DIMENSION_FIELDS = {
    "passenger_count": T.DIM_PASSENGER_COUNT,
    "taxi": T.DIM_TAXI,
    "date": T.DIM_DATE,
    "payment_type": T.DIM_PAYMENT_TYPE,
    "location": T.DIM_LOCATION,
}


def _stored_dimensions(tables: LoadedTables, load: Load) -> Dimensions:
    return Dimensions(**{name: tables.read(table, [load]).drop("load") for name, table in DIMENSION_FIELDS.items()})


def _grown(known: Dimensions, found: Dimensions) -> Dimensions:
    """``known`` with the values that are new in ``found``; each dimension's first column is its key."""
    surrogate = {"passenger_count": "passenger_count_id", "taxi": "taxi_id", "date": "date_id"}
    grown = {name: extend_keys(getattr(known, name), getattr(found, name), key) for name, key in surrogate.items()}
    grown |= {f.name: union_distinct([getattr(known, f.name), getattr(found, f.name)]) for f in fields(Dimensions) if f.name not in surrogate}
    return Dimensions(**grown)


def _gold_parts(tables: LoadedTables, done: list[Load], fact: DataFrame, dims: Dimensions) -> dict[str, DataFrame]:
    """The gold rows that are missing: those of new trips, and old trips paired with new taxi types."""
    reached = max((i + 1 for i, load in enumerate(done) if load.complete), default=0)
    covered, waiting = done[:reached], done[reached:]
    new = fact if not waiting else fact.unionByName(tables.read(T.FACT_TABLE, waiting).select(*fact.columns))
    pairs = [gold.gold_map_analysis(new, dims.taxi, dims.date, dims.location)]
    if covered:
        paired = _stored_dimensions(tables, covered[-1]).taxi
        late = dims.taxi.join(paired.select(F.col("taxi_id").alias("__id")), F.col("taxi_id") == F.col("__id"), "left_anti")
        if not late.isEmpty():
            pairs.append(gold.gold_map_analysis(tables.read(T.FACT_TABLE, covered).select(*fact.columns), late, dims.date, dims.location))
    return {T.GOLD_GENERAL_KPI: gold.gold_general_kpi(new, dims.taxi, dims.date), T.GOLD_MAP_ANALYSIS: union_all(pairs)}


def load_delivery(tables: LoadedTables, delivery: str, yellow: DataFrame, green: DataFrame) -> str:
    """Load one delivery of bronze rows into the star schema; returns what became of it.

    ``success``; ``failed_bronze``, where the suite fails over all rows delivered so far and
    nothing changes; ``failed_silver``, where the gold tables wait for a later delivery;
    or ``loaded before``, when a delivery of this name has been loaded.
    """
    checkpoint_root(tables.spark)
    done = tables.loads()
    if any(load.delivery == delivery for load in done):
        return "loaded before"
    load = tables.new_load()
    counts = tables.write(load, COUNTS, bronze_counts({"yellow": yellow, "green": green}))
    total = union_all([counts, tables.read(COUNTS, done).select(*counts.columns)]) if done else counts
    if not gate_passes(suites.counted_bronze_verdict(total, T.BRONZE_REQUIRED)):
        return "failed_bronze"

    dims = dimensions_of(counts)
    if done:
        dims = _grown(_stored_dimensions(tables, done[-1]), dims)
    dims = Dimensions(**{
        name: tables.write(load, table, sort_rows(getattr(dims, name), [_value_column(name)])) for name, table in DIMENSION_FIELDS.items()
    })
    fact = tables.write(load, T.FACT_TABLE, fact_trips(yellow, green, dims))
    passed = gate_passes(suites.silver_verdict(dims))
    if passed:
        for name, rows in _gold_parts(tables, done, fact, dims).items():
            tables.write(load, name, rows)
    tables.finish(load, delivery, complete=passed)
    return "success" if passed else "failed_silver"


def _value_column(name: str) -> str:
    return {"date": "full_date", "location": "locationid"}.get(name, name)


def name_star(tables: LoadedTables) -> None:
    """Give all tables of the star schema their names; each view follows later loads by itself."""
    loads = tables.loads()
    for table in DIMENSION_FIELDS.values():
        tables.name_table(table, tables.read(table, loads).drop("load").columns, newest_only=True)
    for table in (T.FACT_TABLE, *(T.GOLD_TABLES if any(load.complete for load in loads) else ())):
        tables.name_table(table, tables.read(table, loads).drop("load").columns)
