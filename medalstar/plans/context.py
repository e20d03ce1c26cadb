"""What a job run works with: the input folder, the table store and materialized dimensions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from medalstar.plans import taxi as T
from medalstar.plans.silver import Dimensions, build_dimensions, fact_trips, labelled_trips, store_dimensions
from medalstar.session import checkpoint_root
from medalstar.sources.files import read_table_file
from medalstar.sources.tables import TableStore


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class MaterializedDimensions:
    """Dimensions computed once, on first use, into the checkpoint folder.

    A job that needs two dimensions computes two; a stored dimension has a known,
    small size, so lookups against it can be broadcast after a cheap count.
    """

    def __init__(self, plans: Dimensions):
        self._plans = plans
        self._done: dict[str, DataFrame] = {}

    def _get(self, field_name: str) -> DataFrame:
        if field_name not in self._done:
            self._done[field_name] = materialize(getattr(self._plans, field_name))
        return self._done[field_name]

    passenger_count = property(lambda self: self._get("passenger_count"))
    taxi = property(lambda self: self._get("taxi"))
    date = property(lambda self: self._get("date"))
    payment_type = property(lambda self: self._get("payment_type"))
    location = property(lambda self: self._get("location"))

    def prefetch(self, *fields: str) -> None:
        """Materialize several dimensions at once; their jobs run concurrently."""
        missing = [f for f in fields if f not in self._done]
        if missing:
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                for f, df in zip(missing, pool.map(lambda f: materialize(getattr(self._plans, f)), missing)):
                    self._done[f] = df

    def tables(self) -> dict[str, DataFrame]:
        self.prefetch("passenger_count", "taxi", "date", "payment_type", "location")
        return {
            T.DIM_PASSENGER_COUNT: self.passenger_count,
            T.DIM_TAXI: self.taxi,
            T.DIM_DATE: self.date,
            T.DIM_PAYMENT_TYPE: self.payment_type,
            T.DIM_LOCATION: self.location,
        }


@dataclass
class Run:
    """One job run over the tables stored in ``folder`` (``<folder>/<name>.parquet``)."""

    spark: SparkSession
    folder: str
    database: str = "default"
    _dims: Dimensions | MaterializedDimensions | None = field(default=None, repr=False)

    @property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.database)

    def table(self, name: str) -> DataFrame:
        return read_table_file(self.spark, self.folder, name)

    @property
    def yellow(self) -> DataFrame:
        return self.table("yellow")

    @property
    def green(self) -> DataFrame:
        return self.table("green")

    def dimensions(self) -> Dimensions:
        """The five dimensions of the bronze tables; each is materialized on first use."""
        if self._dims is None:
            self._dims = MaterializedDimensions(build_dimensions(self.yellow, self.green))
        return self._dims

    def stored_dimensions(self) -> Dimensions:
        """Write the five dimensions to the store and use the stored tables from then on."""
        self._dims = store_dimensions(self.store, build_dimensions(self.yellow, self.green))
        return self._dims

    def fact(self, scale: int = 0) -> DataFrame:
        dims = self.dimensions()
        if isinstance(dims, MaterializedDimensions):
            dims.prefetch("date", "taxi", "passenger_count")
        return fact_trips(self.yellow, self.green, dims, scale)

    def trips(self, scale: int = 0) -> DataFrame:
        """The fact's trips with labels in place of keys; needs no dimensions."""
        return labelled_trips(self.yellow, self.green, scale)

    def stored_fact(self) -> DataFrame:
        """Write dimensions, then the fact built from them; returns the stored fact."""
        dims = self.stored_dimensions()
        return self.store.write(fact_trips(self.yellow, self.green, dims), T.FACT_TABLE)
