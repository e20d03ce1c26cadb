"""Column functions and generic operators on small made-up frames."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from medalstar.functions import band_ranges, band_with_overrides, is_readable_amount, map_codes, parse_amount, to_day, to_decimal_comma, weekday_name
from medalstar.operators import ordering, profiling, sets, shaping, star
from medalstar.operators.numbering import number_rows, range_limits
from medalstar.operators.quality import check_thresholds, invalid_percent, missing_percent, required_columns, suite_verdict


def test_parse_amount_scales(spark):
    df = spark.createDataFrame([("2,5",), ("-2,5",), ("0,495",), ("12,500000000000002",), (None,), ("5e-324",)], "t string")
    got = df.select(parse_amount("t", 0).alias("a"), parse_amount("t", 2).alias("b")).collect()
    assert [r["a"] for r in got] == [Decimal(3), Decimal(-3), Decimal(0), Decimal(13), None, Decimal(0)]
    assert [r["b"] for r in got] == [Decimal("2.50"), Decimal("-2.50"), Decimal("0.50"), Decimal("12.50"), None, Decimal("0.00")]


def test_parse_amount_raises_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            spark.createDataFrame([("1.234,50",)], "t string").select(parse_amount("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_readable_amount_rule(spark):
    texts = ["12,5", " -3,01 ", "70", ".5", "5.", "1.234,50", "", "5e-324", "abc", "+1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_readable_amount("t")).collect()]
    assert got == [True, True, True, True, True, False, False, True, False, True]


def test_decimal_comma_round_trip(spark):
    values = [12.5, -3.01, 70.0, 12.500000000000002, 5e-324, 1.0e7, 0.1 + 0.2, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    back = df.select(F.replace(to_decimal_comma("v"), F.lit(","), F.lit(".")).cast("double").alias("b"), "v").collect()
    assert all(r["b"] == r["v"] for r in back if r["v"] is not None)
    assert back[-1]["b"] is None
    assert df.select(to_decimal_comma("v").alias("t")).where(F.col("t").contains(".")).count() == 0


def test_days_and_names(spark):
    df = spark.createDataFrame([("2024-1-7",), ("2024-01-08",)], "t string")
    got = df.select(to_day("t").alias("d")).select("d", weekday_name("d").alias("w")).collect()
    assert [(r["d"], r["w"]) for r in got] == [(dt.date(2024, 1, 7), "Sunday"), (dt.date(2024, 1, 8), "Monday")]


def test_label_rules_first_match_wins(spark):
    df = spark.createDataFrame([(0,), (1,), (50,), (51,), (None,)], "x bigint")
    got = df.select(
        map_codes("x", {1: "one", 0: "zero"}, "other").alias("m"),
        band_ranges("x", [(1, 50, "low"), (1, 100, "wide")], "none").alias("b"),
        band_with_overrides("x", [((50,), "special")], [(1, 100, "range")], "none").alias("o"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("zero", "none", "none"), ("one", "low", "range"), ("other", "low", "special"), ("other", "wide", "range"), ("other", "none", "none"),
    ]


def test_shaping(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 3.0)], "Id int, Name string, x double")
    assert shaping.resolve_column(df, "name") == "Name"
    assert shaping.align_columns(df, ["x", "id"]).columns == ["x", "id"]
    with pytest.raises(ValueError):
        shaping.align_columns(df, ["missing"])
    assert shaping.rename_columns(df, {"Name": "label"}).columns == ["Id", "label", "x"]
    assert shaping.add_constants(df, {"NAME": "z"}).select("Name").distinct().first()[0] == "z"
    assert shaping.filter_complete(df, ["Name"]).count() == 1
    nan = spark.createDataFrame([(float("nan"),)], "x double")
    assert shaping.filter_complete(nan, ["x"]).count() == 1


def test_sets_and_domain(spark):
    a = spark.createDataFrame([(1, 2), (1, 2), (None, 3)], "p bigint, q bigint")
    b = spark.createDataFrame([(2, None)], "p bigint, q bigint")
    assert sets.union_all([a, b]).count() == 4
    assert sets.union_distinct([a, b]).count() == 3
    assert {r[0] for r in sets.value_domain([a, b], ["p", "q"], "v").collect()} == {1, 2, 3}
    assert {r[0] for r in sets.value_domain([a, b], ["p", "q"], "v", keep_null=True).collect()} == {1, 2, 3, None}


def test_profiles(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, 4)], "a bigint, b bigint")
    assert tuple(profiling.profile_shape(df, "t").first()) == ("t", 3, 2)
    rows = {r["column_name"]: (r["null_rows"], r["missing_percent"]) for r in profiling.null_profile(df, "t").collect()}
    assert rows == {"a": (1, 100 / 3), "b": (2, 200 / 3)}
    assert profiling.latest_timestamp(df, "a").first()[0] == 3


def test_surrogate_key_and_lookups(spark):
    dim = star.surrogate_key(spark.createDataFrame([("b",), ("a",), (None,)], "v string"), "v", "k")
    assert {(r["v"], r["k"]) for r in dim.collect()} == {("a", 1), ("b", 2), (None, 3)}
    fact = spark.createDataFrame([("a",), ("c",), (None,)], "v string")
    left = star.lookup_left(fact, dim, {"v": "v"}, {"k": "k"})
    assert sorted((r["v"] or "", r["k"] or 0) for r in left.collect()) == [("", 0), ("a", 1), ("c", 0)]
    assert star.lookup_required(fact, [(dim, {"v": "v"}, {"k": "k"})]).count() == 1
    assert star.row_counts([dim, fact, fact.limit(1)]) == [3, 3, 1]


def test_cross_dimension_pairs_all_rows(spark):
    df = spark.range(2)
    dim = spark.range(1001).withColumnRenamed("id", "d")
    assert star.cross_dimension(df, dim).distinct().count() == 2002
    assert star.cross_dimension(df, dim, max_rows=10).distinct().count() == 2002
    assert star.cross_dimension(df, dim.where("false")).count() == 0


def test_checks_and_verdict(spark):
    df = spark.createDataFrame([(1, "x"), (None, "y"), (3, None), (4, "z")], "a bigint, B string")
    checks = [
        required_columns("t", ["a", "b"]),
        required_columns("t", ["a", "c"]),
        missing_percent("t", "a", "<", 30),
        missing_percent("t", "b", "<", 25),
        invalid_percent("t", "a", [1, 3], "=", 25),
        missing_percent("t", "nope", "<", 10),
    ]
    got = [(r["metric"], r["value"], r["passed"]) for r in check_thresholds(df, checks).collect()]
    assert got == [
        ("schema", None, True), ("schema", None, False), ("missing_percent", 25.0, True),
        ("missing_percent", 25.0, False), ("invalid_percent", 25.0, True), ("missing_percent", None, False),
    ]
    verdict = suite_verdict("t_suite", check_thresholds(df, checks)).first()
    assert tuple(verdict) == ("t_suite", "failed", 3)


def test_distributed_surrogate_key_matches_the_single_window(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("v")).union(spark.createDataFrame([(None,)], "v bigint"))
    single = {(r["v"], r["k"]) for r in star.surrogate_key(df, "v", "k").collect()}
    spread = {(r["v"], r["k"]) for r in star.surrogate_key(df.repartition(9), "v", "k", partitions=6).collect()}
    assert single == spread
    assert {k for _, k in single} == set(range(1, 5002))


def test_rows_are_numbered_within_groups_of_any_size(spark):
    rows = [("big", k * 37 % 3001) for k in range(3000)] + [("small", 5), ("small", None), (None, 2), (None, 1)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(7)
    got = {(r["g"], r["v"]): r["n"] for r in number_rows(df, ["v"], "n", ranges=9, within=["g"]).collect()}
    want = {}
    for group in {g for g, _ in rows}:
        values = sorted((v for g, v in rows if g == group), key=lambda v: (v is None, v or 0))
        want |= {(group, v): place for place, v in enumerate(values, start=1)}
    assert got == want


def test_range_limits_hold_only_the_columns_that_part_the_rows(spark):
    df = spark.range(2000).select((F.col("id") * 7 % 2000).alias("t"), "id", F.lit("x").alias("z"))
    assert {len(limit) for limit in range_limits(df, ["t", "id", "z"], 20)} == {1}
    frequent = df.withColumn("t", F.when(F.col("t") > 500, 500).otherwise(F.col("t")))
    assert {len(limit) for limit in range_limits(frequent, ["t", "id", "z"], 20)} == {2}


def test_number_rows_in_order(spark):
    df = spark.range(900).select(F.when(F.col("id") % 9 > 0, F.col("id") * 37 % 101).alias("t"), "id").repartition(7)
    rows = number_rows(df, ["t", "id"], "n", ranges=30, in_order=True).collect()
    assert [r["n"] for r in rows] == list(range(1, 901))
    assert [(r["t"], r["id"]) for r in rows] == sorted(((r["t"], r["id"]) for r in rows), key=lambda k: (k[0] is None, k[0] or 0, k[1]))


def test_number_rows_keeps_repeats_and_empty_tables(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1 + k // 9),) for k in range(40)], "t timestamp_ntz")
    assert sorted(r["n"] for r in number_rows(df, ["t"], "n", ranges=5).collect()) == list(range(1, 41))
    assert number_rows(df.where("false"), ["t"], "n", ranges=5).count() == 0


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "bigint"])
def test_last_n_by_counting_keeps_the_latest_rows(spark, kind):
    """Many ties at the cut, NULL times, and more rows asked for than there are."""
    start = dt.datetime(2024, 1, 1)
    times = [k * k % 50 for k in range(400)] + [None] * 5
    values = [(None if t is None else t if kind == "bigint" else start + dt.timedelta(seconds=700 * t), k) for k, t in enumerate(times)]
    df = spark.createDataFrame(values, f"t {kind}, k int").repartition(6)
    ordered = sorted(values, key=lambda r: r[1])
    ordered.sort(key=lambda r: (r[0] is not None, r[0] or (0 if kind == "bigint" else start)), reverse=True)
    for n in (1, 57, 400, 402, 1000):
        assert sorted(r["k"] for r in ordering.last_n(df, "t", n).collect()) == sorted(k for _, k in ordered[:n])


def test_last_n_ranks_only_the_rows_at_the_cut(spark):
    df = spark.range(100_000).select((F.col("id") % 1000).alias("v"), "id")
    assert ordering.cut_value(df, "v", 450) == (995, 400)
    assert ordering.cut_value(df, "v", 100_001) is None
