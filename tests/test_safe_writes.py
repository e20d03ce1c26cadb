"""Tables, exports and streams keep every row, whatever runs beside them or fails midway."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from medalstar.functions import amounts, dates
from medalstar.operators.ordering import top_n_per_group
from medalstar.plans import jobs
from medalstar.plans import taxi as T
from medalstar.sources.files import load_delimited, read_table_file, sink_csv
from medalstar.sources.tables import Release, TableStore
from medalstar.streaming import bronze as streams
from medalstar.streaming.runner import latest_updates, stable_keys, write_updates


def test_jobs_that_publish_the_same_tables_can_run_at_once(spark, sf001):
    with ThreadPoolExecutor(2) as pool:
        kpi, pairs = pool.map(lambda job: job(spark, sf001).count(), (jobs.gold_general_kpi, jobs.gold_map_analysis))
    fact = jobs.fact_trips_cents(spark, sf001).count()
    assert (kpi, pairs) == (fact, fact * jobs.dim_taxi(spark, sf001).count())


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    store = TableStore(spark, "failed_writes")
    store.write(spark.range(3), "kept")
    with pytest.raises(Exception, match="stopped"):
        store.write(spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id")), "kept")
    assert store.read("kept").count() == 3


def test_readers_never_meet_tables_of_different_runs(spark, monkeypatch):
    store, names = TableStore(spark, "releases"), ["dim", "fact", "report"]

    def seen():
        return {name: df.first()["run"] for name, df in store.read_together(names).items()}

    def run(number):
        release = Release(store)
        for name in names:
            release.write(spark.createDataFrame([(number,)], "run int"), name)
            if number > 1:
                assert set(seen().values()) == {number - 1}
        return release

    run(1).publish()
    point, between = store.point, []
    monkeypatch.setattr(store, "point", lambda *args: (point(*args), between.append(seen())))
    run(2).publish()
    assert len(between) == 3 and all(len(set(runs.values())) == 1 for runs in between)
    assert {name: store.read(name).first()["run"] for name in names} == dict.fromkeys(names, 2)


def test_a_table_may_change_its_columns(spark):
    store = TableStore(spark, "releases")
    store.write(spark.range(2), "changing")
    store.write(spark.createDataFrame([("a",)], "t string"), "changing")
    assert store.read("changing").collect() == [("a",)]


def test_top_n_is_exact_for_many_tasks(spark):
    rows = spark.range(4000).repartition(40).withColumn("day", F.col("id") % 3)
    top = top_n_per_group(rows, ["day"], [F.desc("id")], 5, fan_in=2)
    assert sorted(r["id"] for r in top.collect()) == list(range(3985, 4000))


def test_text_comes_back_from_an_export_as_it_was(spark):
    texts = [" Y", "N ", "", None, "a\nb\r\nc", 'say "x", y\\', "%N", "100%25", "\\N"]  # made up for the test
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = os.path.join(tempfile.mkdtemp(), "export")
    sink_csv(df, path)
    assert [r["t"] for r in load_delimited(spark, path, df.schema).orderBy("i").collect()] == texts


def test_only_whole_days_and_plain_amounts_are_read(spark):
    days = spark.createDataFrame([("2024-01-07",), ("2024-1-7",), ("2024",), ("2024-01",), ("2024-01-07Tfoo",)], "t string")
    assert [str(r[0]) for r in days.select(dates.to_day("t", strict=False)).collect()] == ["2024-01-07"] * 2 + ["None"] * 3
    with pytest.raises(Exception, match="not a calendar day"):
        days.where("t = '2024-01'").select(dates.to_day("t")).collect()
    money = spark.createDataFrame([("\t12,5 \n",), ("1.2.3",)], "t string")
    assert [r[0] for r in money.select(amounts.is_readable_amount("t")).collect()] == [True, False]


def test_streams_read_each_row_once_from_a_file_or_a_folder(spark, sf001):
    folder = tempfile.mkdtemp()
    for name in ("yellow", "green"):
        read_table_file(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    expected = sum(read_table_file(spark, sf001, name).count() for name in ("yellow", "green"))
    for source, database in ((sf001, "from_files"), (folder, "from_folders")):
        rates = streams.missing_rates(spark, source, TableStore(spark, database))
        assert rates.where(F.col("column_name") == T.BRONZE_COLUMNS[0]).agg(F.sum("rows")).first()[0] == expected


def test_a_repeated_batch_keeps_all_earlier_keys(spark):
    store, path = TableStore(spark), os.path.join(tempfile.mkdtemp(), "totals")

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k string, n int")

    write_updates(rows(("a", 1), ("b", 1)), path, 0)
    with pytest.raises(Exception, match="stopped"):
        write_updates(rows(("b", 2)).withColumn("n", F.raise_error(F.lit("stopped")).cast("int")), path, 1)
    write_updates(rows(("b", 2), ("c", 1)), path, 1)
    assert sorted(map(tuple, latest_updates(store, ["k"], path).collect())) == [("a", 1), ("b", 2), ("c", 1)]


def test_keys_stay_when_earlier_values_arrive(spark):
    store, path = TableStore(spark), os.path.join(tempfile.mkdtemp(), "days")

    def days(*values):
        return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "day_id bigint, day string")

    stable_keys(store, days("02", "03"), "day_id", path)
    later = stable_keys(store, days("01", "02", "03", "04"), "day_id", path)
    assert {r["day"]: r["day_id"] for r in later.collect()} == {"02": 1, "03": 2, "01": 3, "04": 4}


def test_daily_kpi_reads_each_table_once(spark, sf001):
    plan = jobs.daily_kpi_by_taxi(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and "Join" not in plan
