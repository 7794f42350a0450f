"""Column functions: trip minutes, code labels, month windows and exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.functions.codes import PAYMENT_TYPE_LABELS, RATE_TYPE_LABELS, VENDOR_LABELS, decode
from farebox.functions.rounding import round_div, rounded_mean
from farebox.functions.time import duration_minutes, lagged_month, lagged_month_start, month_bounds, month_of


def test_duration_truncates_toward_zero(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 50), dt.datetime(2024, 1, 1, 0, 1, 10)),
            (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 1, 59)),
            (dt.datetime(2024, 1, 1, 0, 1, 30), dt.datetime(2024, 1, 1, 0, 0, 0)),
            (None, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    assert got == [0, 1, -1, None]


def test_code_labels_keep_spaces_and_defaults(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, 5, 6, 7, 99, None]], "c bigint")
    out = df.select("c", decode("c", VENDOR_LABELS, "Unknown").alias("v"),
                    decode("c", RATE_TYPE_LABELS, "Unknown").alias("r"),
                    decode("c", PAYMENT_TYPE_LABELS, "NULL").alias("p")).collect()
    by_code = {r["c"]: r for r in out}
    assert by_code[3]["v"] == "Myle Technologies Inc "
    assert by_code[1]["p"] == "Credit card " and by_code[2]["p"] == "Cash "
    assert by_code[None]["v"] == "Unknown" and by_code[None]["r"] == "Unknown" and by_code[None]["p"] == "NULL"
    assert by_code[99]["r"] == "Unknown" and by_code[7]["p"] == "NULL" and by_code[0]["p"] == "Flex Fare trip"
    assert by_code[4]["v"] == "Unknown" and by_code[7]["v"] == "Helix"


def test_lagged_months_cross_year_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 30),), (dt.date(2024, 1, 31),)], "d date")
    got = df.select(lagged_month("d", 2).alias("m"), lagged_month_start("d", 2).alias("s")).collect()
    assert [(r.m, r.s) for r in got] == [("2024-02", dt.date(2024, 2, 1)), ("2023-11", dt.date(2023, 11, 1))]
    assert month_of("2025-12-15", 2) == "2025-10" and month_of("2026-02-15", 2) == "2025-12"
    assert month_bounds("2025-12") == (dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1))


def _half_up(value: Decimal, places: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-100000, max_value=100000), min_size=1, max_size=12))
def test_rounded_mean_is_exact_half_away_from_zero(spark, cents):
    values = [c / 100 for c in cents]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(rounded_mean("x", 2).alias("m")).first()["m"]
    exact = sum(Decimal(c) for c in cents) / 100 / len(cents)
    assert got == _half_up(exact, 2)


def test_round_div_ties_and_signs(spark):
    df = spark.createDataFrame([(5, 1000), (-5, 1000), (15, 1000), (1, 3), (-2, 3), (7, None), (7, 0)],
                               "n bigint, d bigint")
    got = [r[0] for r in df.select(round_div("n", "d", 2)).collect()]
    assert got == [0.01, -0.01, 0.02, 0.33, -0.67, None, None]


def test_average_of_all_null_values_is_null(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "g int, p bigint")
    row = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"), rounded_mean("p", 1, amount=False).alias("a")).first()
    assert row["n"] == 2 and row["a"] is None


def test_month_folders_carry_their_month(spark, sf0001, tmp_path):
    from farebox.sources.landed import read_landed, read_month_folder, read_month_folders
    from farebox.plans.inputs import trip_paths
    current = spark.read.parquet(trip_paths(sf0001)[0])
    for month in ("2025-10", "2025-11"):
        (current.filter(F.col("landing_month") == month).drop("landing_month")
         .write.parquet(str(tmp_path / month)))
    both = read_month_folders(spark, str(tmp_path))
    expected = read_landed(spark, trip_paths(sf0001)[:1]).filter(F.col("landing_month").isin("2025-10", "2025-11"))
    assert sorted(map(repr, both.collect())) == sorted(map(repr, expected.collect()))
    one = read_month_folder(spark, str(tmp_path), "2025-11")
    assert one.count() == expected.filter(F.col("landing_month") == "2025-11").count()


def test_round_measures_rounds_ties_away_from_zero(spark):
    from farebox.operators.summaries import round_measures
    df = spark.createDataFrame([(1.005, -2.675, 0.125)], "a double, b double, c double")
    row = round_measures(df, {"a": 2, "b": 2, "c": 2}).first()
    assert (row.a, row.b, row.c) == (1.01, -2.68, 0.13)
