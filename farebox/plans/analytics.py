"""Sketch, graph and model jobs over the backfill rows, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import graph as G
from farebox.operators import models as M
from farebox.operators import peaks as P
from farebox.operators import sketches as K
from farebox.operators.cleanse import filter_range
from farebox.operators.enrich import open_versions
from farebox.operators.quality import dedup_trips
from farebox.plans import inputs as I

# Train on pickups before November 2025, test on November 2025.
TRAIN_BEFORE = "2025-11-01 00:00:00"
TEST_MONTH = "2025-11"


def fare_quantiles_exact_daily(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median and 90th-percentile fare per pickup date."""
    return K.fare_quantiles_exact_daily(I.backfill_enriched(spark, root))


def approx_fare_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile fare per pickup date from a quantile summary."""
    return K.approx_fare_quantiles_daily(I.backfill_enriched(spark, root))


def approx_distinct_zone_pairs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Exact trips and an estimate of distinct pickup-dropoff zone pairs per pickup date."""
    return K.approx_distinct_zone_pairs_daily(I.backfill_cleansed(spark, root))


def approx_top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones holding a large share of all landed rows."""
    I.pin_utc(spark)
    return K.heavy_pickup_zones(I.landed(spark, root))


def period_fare_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fare quantiles and distinct zone pairs per week and month, from one stored sketch per day."""
    I.pin_utc(spark)
    lake, daily = I.job_lakehouse(spark, "period_fare_profile"), ("gold", "daily_sketches")
    lake.overwrite(K.daily_sketches(filter_range(I.landed(spark, root), K.PICKUP, I.BACKFILL_START, I.BACKFILL_END)), *daily)
    return K.period_fare_profile(lake.read(*daily))


def meter_clock_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Pickup times shared by improbably many landed trips."""
    I.pin_utc(spark)
    return K.shared_pickup_times(I.landed(spark, root))


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """The most trips under way at once per pickup zone, over distinct landed records."""
    I.pin_utc(spark)
    return P.peak_trips_under_way(dedup_trips(I.landed(spark, root)))


SAMPLE_SEED = 20250601


def stratified_trip_sample(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent sample of the backfill's enriched trips within every vendor."""
    return I.backfill_enriched(spark, root, K.sampled_rows(0.01, SAMPLE_SEED))


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Zones ranked by PageRank over the trip flow graph."""
    return G.zone_flow_rank(I.backfill_cleansed(spark, root))


def zone_link_groups(spark: SparkSession, root: str) -> DataFrame:
    """Zones grouped into areas linked by substantial two-way traffic."""
    return G.zone_link_groups(I.backfill_cleansed(spark, root))


def fare_model(spark: SparkSession, root: str) -> DataFrame:
    """Fare predicted from distance, minutes, rate, zones and hour; error against a median baseline."""
    return M.fare_model(I.backfill_cleansed(spark, root), TRAIN_BEFORE, TEST_MONTH)


def tip_model(spark: SparkSession, root: str) -> DataFrame:
    """Tip on card-paid trips predicted from the trip; error against a median baseline."""
    return M.tip_model(I.backfill_cleansed(spark, root), TRAIN_BEFORE, TEST_MONTH)


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Trip minutes predicted from distance, zones and pickup time; error against a median baseline."""
    return M.trip_duration_model(I.backfill_cleansed(spark, root), TRAIN_BEFORE, TEST_MONTH)


def demand_forecast_zone_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Forecast November 2025's hourly pickups per zone from all earlier months."""
    return M.demand_forecast_zone_hourly(I.backfill_cleansed(spark, root), TEST_MONTH)


def zone_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones clustered by the shape of their weekly demand."""
    return M.zone_demand_clusters(I.backfill_cleansed(spark, root), open_versions(I.backfill_zones(spark, root)))


def fare_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per trip: how far its fare lies from comparable trips, and whether to flag it."""
    return M.fare_anomaly_scores(I.all_cleansed(spark, root))
