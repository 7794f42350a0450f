"""Sketches, graph and models against brute force and their stated bounds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators import graph as G
from farebox.operators import sketches as K
from farebox.operators.peaks import peak_trips_under_way
from farebox.plans import analytics as A
from farebox.plans import inputs as I


def _links(spark, pairs):
    return spark.createDataFrame(pairs, "pu_location_id int, do_location_id int")


def _pagerank(edges, d=0.85):
    nodes = sorted({u for e in edges for u in e})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in edges:
        w[index[u], index[v]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_flow_rank_matches_power_iteration(spark):
    # Made-up trips: a cycle, a self-trip, repeats and a zone without outgoing trips.
    edges = [(1, 2), (2, 3), (3, 1), (1, 3), (3, 3), (2, 4), (2, 4), (5, 1)]
    got = {r.location_id: r.rank for r in G.zone_flow_rank(_links(spark, edges)).collect()}
    expected = _pagerank(edges)
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-8)


def test_link_groups_match_union_find(spark):
    # 40 made-up trips: T / 2000 rounds the link threshold below one trip, so any traffic links.
    edges = [(1, 2), (2, 1), (3, 4), (5, 5), (6, 7), (7, 8)] + [(9, 9)] * 34
    got = {r.location_id: r.group_id for r in G.zone_link_groups(_links(spark, edges)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6, 8: 6, 9: 9}


def test_link_threshold_excludes_light_pairs(spark):
    edges = [(1, 2)] * 3 + [(3, 4)] + [(9, 9)] * 3996
    got = {r.location_id: r.group_id for r in G.zone_link_groups(_links(spark, edges)).collect()}
    assert got[2] == 1 and got[4] == 4


def test_approx_distinct_pairs_within_five_percent(spark, sf001):
    cleansed = I.backfill_cleansed(spark, sf001)
    approx = {r.pickup_date: r for r in K.approx_distinct_zone_pairs_daily(cleansed).collect()}
    exact = (cleansed.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
             .groupBy(F.col("tpep_pickup_datetime").cast("date").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("pu_location_id", "do_location_id").alias("k"))
             .collect())
    for row in exact:
        got = approx[row.d]
        assert got.trips == row.n and got.approx_pairs >= 1
        assert abs(got.approx_pairs - row.k) <= 0.05 * row.k


def test_approx_quantile_ranks_within_bound(spark, sf001):
    enriched = I.backfill_enriched(spark, sf001)
    approx = {r.pickup_date: r for r in K.approx_fare_quantiles_daily(enriched).collect()}
    fares: dict = {}
    for r in enriched.select(F.col("tpep_pickup_datetime").cast("date").alias("d"), "fare_amount").collect():
        if r.fare_amount is not None:
            fares.setdefault(r.d, []).append(r.fare_amount)
    for day, values in fares.items():
        values.sort()
        n = len(values)
        got = approx[day]
        assert got.fares == n and got.p50_fare <= got.p90_fare
        for q, v in ((0.5, got.p50_fare), (0.9, got.p90_fare)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert min(abs(r - q * n) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_heavy_zones_reported_by_share(spark, sf001):
    landed = I.landed(spark, sf001).filter(F.col("PULocationID").isNotNull())
    n = landed.count()
    counts = {r[0]: r[1] for r in landed.groupBy("PULocationID").count().collect()}
    got = {r.PULocationID: r.approx_trips for r in K.heavy_pickup_zones(landed).collect()}
    for zone, c in counts.items():
        if c >= 0.05 * n:
            assert zone in got
        if c < 0.04 * n:
            assert zone not in got
    for zone, c in got.items():
        assert abs(c - counts[zone]) <= 0.005 * n


def test_sample_size_per_vendor_and_seed(spark, sf001):
    enriched = I.backfill_enriched(spark, sf001)
    sample = A.stratified_trip_sample(spark, sf001)
    sizes = {r.vendor: r["count"] for r in enriched.groupBy("vendor").count().collect()}
    kept = {r.vendor: r["count"] for r in sample.groupBy("vendor").count().collect()}
    for vendor, n in sizes.items():
        k = kept.get(vendor, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    again = A.stratified_trip_sample(spark, sf001)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, sample.collect()))


@pytest.mark.parametrize("model, share", [(A.fare_model, 0.5), (A.tip_model, 0.7), (A.trip_duration_model, 0.7)])
def test_model_error_stays_below_a_share_of_the_median_baseline(spark, sf001, model, share):
    row = model(spark, sf001).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.model_mae <= share * row.baseline_mae


def test_forecast_total_tracks_the_held_out_month(spark, sf001):
    rows = A.demand_forecast_zone_hourly(spark, sf001)
    months = {r[0] for r in rows.select(F.date_format("forecast_hour", "yyyy-MM")).distinct().collect()}
    assert months == {"2025-11"}
    forecast = rows.agg(F.sum("forecast_trips")).first()[0]
    actual = (I.backfill_cleansed(spark, sf001)
              .filter(F.date_format("tpep_pickup_datetime", "yyyy-MM") == "2025-11")
              .filter(F.col("pu_location_id").isNotNull()).count())
    assert abs(forecast - actual) <= 0.25 * actual


def test_every_zone_gets_one_cluster(spark, sf001):
    rows = A.zone_demand_clusters(spark, sf001).collect()
    ids = [r.location_id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.cluster for r in rows} <= set(range(6))
    pickup_zones = I.backfill_cleansed(spark, sf001).filter(F.col("pu_location_id").isNotNull()) \
        .select("pu_location_id").distinct().count()
    assert len(ids) == pickup_zones


def test_peaks_read_the_trips_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    at = [dt.datetime(2025, 6, d, h) for d, h in ((1, 23), (2, 1), (2, 2), (4, 5))]
    trips = spark.createDataFrame([(7, at[0], at[2]), (7, at[1], at[3])], "PULocationID int, tpep_pickup_datetime timestamp_ntz, "
                                  "tpep_dropoff_datetime timestamp_ntz")  # made up
    found = peak_trips_under_way(trips.mapInArrow(counted, trips.schema)).collect()
    assert [tuple(r) for r in found] == [(7, 2, at[1], at[2])]
    assert read.value == 2
