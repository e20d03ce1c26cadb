"""Stream sources, progress folders and sinks shared by the incremental jobs."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from medalstar.operators.star import extend_keys
from medalstar.sources.files import read_table_file
from medalstar.sources.tables import TableStore


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files, with the table's own schema.

    The table may be one Parquet file or a folder of part files, where new ones are picked
    up as they land.  The braces make the path a pattern, which a single file needs.
    """
    schema = read_table_file(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


@dataclass(frozen=True)
class StreamFolders:
    """Where one incremental job keeps its progress and its output.

    One folder per output and input: a rerun on the same input resumes from its saved
    progress and extends its own output; another input gets folders of its own, so two
    inputs never share offsets, state or rows.  Output and progress sit side by side, so
    they live and go together.
    """

    progress: str
    output: str
    keys: str


def stream_folders(store: TableStore, sink: str, inputs: str) -> StreamFolders:
    key = hashlib.sha1(inputs.encode()).hexdigest()[:12]
    base = f"{store.root}/_streams/{sink}-{key}"
    return StreamFolders(progress=f"{base}/progress", output=f"{base}/output", keys=f"{base}/keys")


def run_until_caught_up(writer: DataStreamWriter, progress: str) -> None:
    """Process everything that has arrived, then stop; failures surface as errors."""
    query = writer.option("checkpointLocation", progress).trigger(availableNow=True).start()
    query.awaitTermination()


def newest_version(store: TableStore, location: str) -> tuple[int, DataFrame] | None:
    """The number and rows of the newest complete version stored at ``location``, if there is one.

    A version that could not be written whole has no visible files and is passed over.  The
    numbers are read off the folders' names, so earlier versions are not opened.
    """
    versions = store.read_folder(location)
    numbers = [int(re.search(r"/version=(\d+)/", file)[1]) for file in versions.inputFiles()] if versions is not None else []
    return (max(numbers), versions.where(F.col("version") == max(numbers)).drop("version")) if numbers else None


def write_updates(updates: DataFrame, location: str, batch_id: int) -> None:
    """Store the rows that a batch of a streaming aggregation has changed, and only these.

    A batch that fails and is run again replaces its own rows, so the cost of a batch does not
    depend on how many came before.
    """
    updates.write.mode("overwrite").parquet(f"{location}/version={batch_id}")


def latest_updates(store: TableStore, keys: list[str], location: str) -> DataFrame:
    """The rows stored by ``write_updates``: for each combination of ``keys`` the latest."""
    stored = store.read_folder(location)
    values = [c for c in stored.columns if c not in (*keys, "version")]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("latest"))
    return latest.select(*keys, "latest.*").select(*[c for c in stored.columns if c != "version"])


def stable_keys(store: TableStore, dim: DataFrame, key: str, location: str) -> DataFrame:
    """``dim`` with the keys that its rows had in earlier runs; new rows get the next free keys."""
    newest = newest_version(store, location)
    number, rows = 0, dim
    if newest:
        number, known = newest
        rows = extend_keys(known, dim, key).checkpoint()
        if rows.count() == known.count():
            return known
    rows.write.mode("overwrite").parquet(f"{location}/version={number + 1}")
    return newest_version(store, location)[1]
