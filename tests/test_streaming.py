"""Streaming jobs: same answer as batch whatever the batch sizes, and resumable."""

import os
import tempfile

from pyspark.sql import functions as F

from medalstar.operators.profiling import null_profile
from medalstar.plans import taxi as T
from medalstar.sources.files import read_table_file
from medalstar.sources.tables import TableStore
from medalstar.streaming import bronze as streams


def _split_copy(spark, source, parts, first_parts):
    """Copy both bronze tables into a new folder as several part files each.

    Only the first ``first_parts`` parts are written now; the function returns a
    callable that writes the rest, standing in for rows that arrive later.
    """
    folder = tempfile.mkdtemp(prefix="medalstar-stream-")
    chunks = {}
    for name in ("yellow", "green"):
        df = read_table_file(spark, source, name).withColumn("__part", F.abs(F.xxhash64(*T.BRONZE_COLUMNS)) % parts)
        chunks[name] = df

    def write(which):
        for name, df in chunks.items():
            for p in which:
                df.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(
                    os.path.join(folder, f"{name}.parquet")
                )

    write(range(first_parts))
    return folder, lambda: write(range(first_parts, parts))


def _batch_rates(spark, folder):
    parts = [null_profile(read_table_file(spark, folder, n), n, T.BRONZE_COLUMNS) for n in ("yellow", "green")]
    return {(r["dataset"], r["column_name"]): (r["rows"], r["null_rows"]) for p in parts for r in p.collect()}


def test_missing_rates_resume_without_double_counting(spark, sf001):
    folder, arrive = _split_copy(spark, sf001, parts=4, first_parts=2)
    store = TableStore(spark, "stream_rates_test")
    streams.missing_rates(spark, folder, store, max_files_per_trigger=1)
    arrive()
    streams.missing_rates(spark, folder, store, max_files_per_trigger=1)
    result = streams.missing_rates(spark, folder, store, max_files_per_trigger=1)
    got = {(r["dataset"], r["column_name"]): (r["rows"], r["null_rows"]) for r in result.collect()}
    assert got == _batch_rates(spark, folder)


def test_daily_kpi_counts_late_rows_once(spark, sf001):
    folder, arrive = _split_copy(spark, sf001, parts=3, first_parts=1)
    store = TableStore(spark, "stream_kpi_test")
    streams.daily_kpi(spark, folder, store, max_files_per_trigger=1)
    arrive()
    result = streams.daily_kpi(spark, folder, store, max_files_per_trigger=1)
    expected = streams.daily_kpi(spark, sf001, TableStore(spark, "stream_kpi_whole"))
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_dedup_emits_each_row_once_across_restarts(spark, sf001):
    folder, arrive = _split_copy(spark, sf001, parts=3, first_parts=1)
    store = TableStore(spark, "stream_dedup_test")
    streams.dedup_rows(spark, folder, store, max_files_per_trigger=1)
    arrive()
    # A reloaded copy of already-seen rows arrives as a new file.
    read_table_file(spark, folder, "yellow").limit(50).coalesce(1).write.mode("append").parquet(os.path.join(folder, "yellow.parquet"))
    result = streams.dedup_rows(spark, folder, store, max_files_per_trigger=1)
    expected = sum(read_table_file(spark, sf001, n).distinct().count() for n in ("yellow", "green"))
    assert result.count() == expected
    assert result.distinct().count() == expected


def test_fact_append_equals_the_full_build(spark, sf001):
    from medalstar.plans.context import Run

    run = Run(spark, sf001)
    store = TableStore(spark, "stream_fact_test")
    appended = streams.fact_append(spark, sf001, store, run.dimensions())
    full = run.fact()
    assert appended.exceptAll(full).count() == 0 and full.exceptAll(appended).count() == 0


def test_two_inputs_keep_separate_outputs(spark, sf001, odd):
    store = TableStore(spark, "stream_two_inputs")
    first = streams.daily_kpi(spark, sf001, store).collect()
    other = streams.daily_kpi(spark, odd, store)
    again = streams.daily_kpi(spark, sf001, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    expected = streams.daily_kpi(spark, odd, TableStore(spark, "stream_odd_only"))
    assert other.exceptAll(expected).count() == 0 and expected.exceptAll(other).count() == 0
