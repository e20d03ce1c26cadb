"""Stored tables that grow by loads, where a load becomes visible all at once.

A load writes its rows beside those of earlier loads and never touches these.  What counts
is a log with one line for each finished load, written last: until then no reader sees
any of the load's rows, and afterwards all of them, in every table.  A load that breaks off
leaves files that no reader looks at.  One load runs at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalstar.operators.sqltext import ident
from medalstar.sources.tables import TableStore

LOG_SCHEMA = "number bigint, load string, delivery string, complete boolean"


@dataclass(frozen=True)
class Load:
    """One line of the log.  ``complete`` is False where a gate kept a load from its last tables."""

    number: int
    load: str
    delivery: str
    complete: bool


class LoadedTables:
    """Tables under one folder of ``store``; each has a part for every load that wrote to it.

    ``inputs`` tells sets of tables apart that are loaded from different places.
    """

    def __init__(self, store: TableStore, name: str, inputs: str = ""):
        self.store, self.spark = store, store.spark
        self.root = f"{store.root}/_loads/{name}-{hashlib.sha1(inputs.encode()).hexdigest()[:12]}"

    def loads(self) -> list[Load]:
        """All finished loads, in order."""
        log = self.store.read_folder(f"{self.root}/log")
        return [] if log is None else [Load(*row) for row in log.select("number", "load", "delivery", "complete").orderBy("number").collect()]

    def new_load(self) -> str:
        """The id of a load that is about to write."""
        return f"r{uuid.uuid4().hex}"

    def write(self, load: str, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store a load's part of ``table``; returns it as stored."""
        folder = f"{self.root}/{table}/load={load}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def finish(self, load: str, delivery: str, complete: bool = True) -> None:
        """Let the load's rows count from now on."""
        done = self.loads()
        line = (done[-1].number + 1 if done else 1, load, delivery, complete)
        self.spark.createDataFrame([line], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def read(self, table: str, loads: Sequence[Load]) -> DataFrame:
        """The parts of ``table`` that ``loads`` wrote, with their ``load``."""
        return self.spark.read.parquet(f"{self.root}/{table}").where(F.col("load").isin([part.load for part in loads]))

    def name_table(self, table: str, columns: Sequence[str], newest_only: bool = False) -> None:
        """Give the store a view ``table`` of all finished loads' rows, or of the newest load's.

        All views read the same log, so a new load shows in each of them at the same moment.
        """
        log = f"parquet.`{self.root}/log`"
        chosen = f"= (SELECT max_by(load, number) FROM {log})" if newest_only else f"IN (SELECT load FROM {log})"
        self.store.ensure_database()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.store.qualified(table)} AS "
            f"SELECT {', '.join(map(ident, columns))} FROM parquet.`{self.root}/{table}` WHERE load {chosen}"
        )


def deliver_days(tables: LoadedTables, delivery: str, parts: dict[str, DataFrame], day: str = "day") -> None:
    """Load rows that replace all earlier ones of the days they cover, in each table of ``parts``.

    Only the covered days are written.  Rows without a day replace those without one.
    """
    load = tables.new_load()
    for name, rows in parts.items():
        stored = tables.write(load, name, rows.repartition(day, F.floor(F.rand(1) * 8)), [day])
        tables.write(load, f"{name}_days", stored.select(day).distinct())
    tables.finish(load, delivery)


def current_days(tables: LoadedTables, name: str, day: str = "day") -> DataFrame:
    """The rows of table ``name``: of each day those of the newest load that covers it."""
    loads = tables.loads()
    numbers = tables.spark.createDataFrame([(part.load, part.number) for part in loads], "load string, number bigint")
    newest = tables.read(f"{name}_days", loads).join(F.broadcast(numbers), "load").groupBy(day).agg(F.max_by("load", "number").alias("newest"))
    newest = newest.withColumnRenamed(day, "__day")
    rows = tables.read(name, loads)
    chosen = (F.col("load") == F.col("newest")) & F.col(day).eqNullSafe(F.col("__day"))
    return rows.join(F.broadcast(newest), chosen).drop("load", "newest", "__day")
