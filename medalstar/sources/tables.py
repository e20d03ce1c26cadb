"""Named tables in a namespace, and SQL transforms over DataFrames."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from medalstar.session import warehouse_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
# Held while a name is pointed to another folder.
_NAMING = Lock()


class TableStore:
    """A namespace of named Parquet tables.

    Each version of a table lives in a folder of its own under ``root``, and the session
    catalog names the current one under ``database``.  Writing replaces the table's
    earlier contents, never appends; folders of earlier versions stay for their readers.  By default the namespace sits in the session's
    warehouse: ``<warehouse>`` for ``default``, ``<warehouse>/<database>.db`` otherwise.
    """

    def __init__(self, spark: SparkSession, database: str = "default", root: str | None = None):
        if not _NAME.match(database):
            raise ValueError(f"bad namespace name {database!r}")
        self.spark = spark
        self.database = database
        base = warehouse_root(spark)
        self.root = (root or (base if database == "default" else f"{base}/{database}.db")).rstrip("/")
        self._database_ready = database == "default"

    def ensure_database(self) -> None:
        """Create the namespace if it is not there yet."""
        if not self._database_ready:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
            self._database_ready = True

    def qualified(self, name: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"`{self.database}`.`{name}`"

    def new_folder(self, name: str) -> str:
        """A folder that no other run uses."""
        return f"{self.root}/_runs/{name}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as table ``name``, replacing earlier contents; returns what this call stored.

        The rows go to a folder of their own, and the name is pointed to it once it is
        complete.  So a failed write leaves the earlier table as it was, writers of one
        table do not disturb each other, and readers of an earlier version keep it.
        """
        return self.write_all({name: df})[name]

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store several independent tables, which take over their names together; their jobs run concurrently."""
        release = Release(self)
        written = release.write_all(tables)
        release.publish()
        return written

    def point(self, name: str, folder: str, schema: StructType) -> None:
        """Let table ``name`` stand for the Parquet files in ``folder``.

        One change of the table's location in the catalog, so the name always works.  Only a
        table whose columns change is dropped and made anew.
        """
        catalog, table = self.spark.catalog, self.qualified(name)
        with _NAMING:
            self.ensure_database()
            if catalog.tableExists(table):
                if catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(f"{table} is not a table of this store")
                if self.spark.table(table).schema == schema:
                    self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
                    return
                self.spark.sql(f"DROP TABLE {table}")
            catalog.createTable(table, path=folder, source="parquet")

    def folder_of(self, name: str) -> str:
        """The folder that table ``name`` stands for now."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def read(self, name: str) -> DataFrame:
        """The stored table ``name``."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def read_together(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Tables that one run has published together, all from the same run.

        The first name decides: the others are read beside its files.  So a reader that comes
        while a later run takes over the names sees all of its tables or none.
        """
        run = self.folder_of(names[0]).rpartition("/")[0]
        return {name: self.spark.read.parquet(f"{run}/{name}") for name in names}

    def read_folder(self, path: str) -> DataFrame | None:
        """The Parquet data stored at ``path``, or None when there is no such folder."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")


class Release:
    """Tables that one run writes side by side, and that take over their names together.

    Until ``publish`` no reader sees any of them.
    """

    def __init__(self, store: TableStore):
        self.store, self.folder = store, store.new_folder("run")
        self._schemas: dict[str, StructType] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` for table ``name``; returns it as stored."""
        df.write.parquet(f"{self.folder}/{name}")
        stored = self.store.spark.read.parquet(f"{self.folder}/{name}")
        self._schemas[name] = stored.schema
        return stored

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Store several independent tables; their jobs run concurrently."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self.write, df, name) for name, df in tables.items()}
            return {name: future.result() for name, future in futures.items()}

    def publish(self) -> None:
        """Point the names of all tables written so far to this run's files."""
        for name, schema in self._schemas.items():
            self.store.point(name, f"{self.folder}/{name}", schema)


def sql_transform(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run a user's SELECT over named DataFrame arguments.

    Refer to arguments in braces: ``sql_transform(spark, "SELECT * FROM {trips}",
    trips=df)``.  Common table expressions and derived tables work as in any query;
    the statement is planned together with the arguments' own plans.
    """
    return spark.sql(sql, **tables)


def store_transform(store: TableStore, sql: str, output: str, **tables: DataFrame) -> DataFrame:
    """Store the result of a user's SELECT as table ``output``, replacing earlier contents; returns it as stored."""
    return store.write(sql_transform(store.spark, sql, **tables), output)
