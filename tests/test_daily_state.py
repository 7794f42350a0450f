"""Figures made from small stored state equal, or come near enough to, those made from all trips."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.operators.peaks import peak_trips_under_way
from farebox.operators.sketches import shared_pickup_times
from farebox.plans import analytics, jobs
from farebox.plans import inputs as I
from farebox.plans import reference_sql as R
from farebox.plans.pipeline import add_file_to_summary, publish_latest_revisions, read_daily_revisions, read_gold
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_revisions_equal_the_measures_of_all_trips_so_far(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(jobs.daily_summary_revisions(spark, root), duck(root), R.DAILY_SUMMARY_REVISIONS_SQL)


def test_adding_a_file_again_changes_nothing(spark, sf0001):
    lake, landed = I.job_lakehouse(spark, "revisions"), I.landed(spark, sf0001)
    for month in ("2025-08", "2025-09", "2025-08"):
        add_file_to_summary(lake, landed, month)
    publish_latest_revisions(lake)
    known = landed.filter("landing_month in ('2025-08', '2025-09') and date_format(tpep_pickup_datetime, 'yyyy-MM') "
                          "in ('2025-08', '2025-09')").count()
    assert read_daily_revisions(lake).agg(F.sum("new_trips")).first()[0] == known
    assert read_gold(lake).agg(F.sum("total_trips")).first()[0] == known


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_peaks_equal_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(analytics.peak_trips_under_way(spark, root), duck(root), R.PEAK_TRIPS_UNDER_WAY_SQL)


def test_a_trip_that_starts_as_another_ends_takes_its_place(spark):
    rows = [(1, "2025-01-01 10:00", "2025-01-03 10:00"), (1, "2025-01-03 10:00", "2025-01-03 11:00"),
            (1, "2025-01-03 12:00", "2025-01-03 12:00"), (None, "2025-01-01 10:00", "2025-01-01 10:05"), (2, "2025-01-02", "2025-01-01")]
    trips = spark.createDataFrame(rows, "PULocationID int, a string, b string").select(
        "PULocationID", F.col("a").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("b").cast("timestamp_ntz").alias("tpep_dropoff_datetime"))
    found = {r.PULocationID: (r.peak_trips, str(r.peak_start), str(r.peak_end)) for r in peak_trips_under_way(trips).collect()}
    assert found == {1: (1, "2025-01-01 10:00:00", "2025-01-03 11:00:00"), None: (1, "2025-01-01 10:00:00", "2025-01-01 10:05:00")}


def test_period_profiles_stay_within_their_error(spark, sf001):
    fares, pairs = defaultdict(list), defaultdict(set)
    for r in I.landed(spark, sf001).filter("tpep_pickup_datetime >= '2025-06-01' and tpep_pickup_datetime < '2025-12-01'").select(
            "fare_amount", "PULocationID", "DOLocationID", *[
                F.trunc(F.col("tpep_pickup_datetime").cast("date"), p).alias(p) for p in ("month", "week")]).collect():
        for period in ("month", "week"):
            fares[period, r[period]].append(r.fare_amount)
            pairs[period, r[period]].add((r.PULocationID, r.DOLocationID))
    found = {(r.period, r.period_start): r for r in analytics.period_fare_profile(spark, sf001).collect()}
    assert found.keys() == fares.keys()
    for key, values in fares.items():
        values.sort()
        n, row = len(values), found[key]
        assert row.trips == n and abs(row.approx_pairs - len(pairs[key])) <= 0.05 * len(pairs[key])
        for value, share in ((row.p50_fare, 0.5), (row.p90_fare, 0.9)):
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert low <= high and low - 0.01 * n - 1 <= share * n <= high + 0.01 * n + 1


def test_shared_pickup_times_are_found(spark, sf001):
    trips = I.landed(spark, sf001)
    times = Counter(r[0] for r in trips.select("tpep_pickup_datetime").collect())
    n = sum(times.values())
    found = dict(map(tuple, shared_pickup_times(trips).collect()))
    assert {t for t, c in times.items() if c >= max(4, 0.0001 * n)} <= found.keys()
    assert all(times[t] == c >= max(4, 0.00005 * n) for t, c in found.items())
