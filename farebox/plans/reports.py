"""Reporting and data-quality jobs, each a function of ``(spark, data_dir)``.

Reports over "the backfill" use the rows the historical backfill stores
(pickups of June to November 2025, zones from the 2025-11-01 lookup),
derived lazily from the landed tables with the same transforms, so Catalyst
prunes every column and pushes the pickup window into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import quality as Q
from farebox.operators import summaries as S
from farebox.operators.cleanse import PICKUP, filter_after
from farebox.plans import inputs as I
from farebox.schema import LANDING_MONTH, RAW_NAMES

# ---------------------------------------------------------------------------- gold-style reports


def revenue_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded revenue per vendor, smallest first."""
    return S.revenue_by_vendor(I.backfill_enriched(spark, root))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Trips, average fare, revenue and average distance per pickup month."""
    return S.monthly_kpis(I.backfill_enriched(spark, root))


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    """The October 2025 days of the daily summary, for the dashboard chart."""
    return S.daily_series(I.backfill_daily(spark, root), "2025-10")


def vendor_mix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and average fare per vendor, most trips first."""
    return S.vendor_mix(I.backfill_enriched(spark, root))


def payment_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of trips per payment type label."""
    return S.payment_share(I.backfill_enriched(spark, root))


def daily_summary_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary's seven measures per pickup date and vendor."""
    return S.daily_summary_by_vendor(I.backfill_enriched(spark, root))


def vendor_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's share of a pickup month's trips."""
    return S.vendor_monthly_share(I.backfill_enriched(spark, root))


def surcharge_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Congestion, airport, central-district and toll money per pickup month."""
    return S.surcharge_revenue_monthly(I.backfill_enriched(spark, root))


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup month with the change from the month before."""
    return S.month_over_month_change(S.monthly_kpis(I.backfill_enriched(spark, root)))


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips, minutes and revenue between every pickup and dropoff zone pair."""
    return S.zone_pair_flows(I.backfill_cleansed(spark, root))


def borough_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup date and pickup borough."""
    return S.borough_daily_summary(I.backfill_enriched(spark, root))


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips and average fare by weekday and hour of pickup."""
    return S.hourly_demand_profile(I.backfill_enriched(spark, root))


def top_pickup_zones_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest pickup zones of each pickup month."""
    return S.top_pickup_zones_monthly(I.backfill_cleansed(spark, root))


def tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Tips relative to fares per payment type."""
    return S.tip_rate_by_payment(I.backfill_enriched(spark, root))


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly airport-fee trips, JFK and Newark rate trips, and airport fee income."""
    return S.airport_trip_summary(I.backfill_enriched(spark, root))


def trip_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trips per duration bucket, negative and multi-day trips included."""
    return S.trip_duration_histogram(I.backfill_cleansed(spark, root))


def fare_component_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per month and vendor: trips whose total is not the sum of its parts, and the largest gap."""
    return S.fare_component_mismatch(I.backfill_enriched(spark, root))


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day trips and revenue for each summary day."""
    return S.rolling_7day_revenue(I.backfill_daily(spark, root))


def zone_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zones ranked by revenue within their borough."""
    return S.zone_revenue_rank(I.backfill_enriched(spark, root))


def borough_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue by pickup borough and payment type, with subtotals and a total."""
    return S.borough_payment_rollup(I.backfill_enriched(spark, root))


def borough_vendor_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup borough, one column per vendor."""
    return S.borough_vendor_pivot(I.backfill_enriched(spark, root))


def unnamed_zone_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Backfill trips per month whose pickup or dropoff zone has no name."""
    return S.unnamed_zone_trips_monthly(I.backfill_enriched(spark, root))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips averaging over 100 miles per hour."""
    return S.speed_outliers(I.backfill_cleansed(spark, root))


def monthly_counts_from_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary rolled up to months."""
    return S.monthly_counts_from_daily(I.backfill_daily(spark, root))


DAILY_AFTER_BOUND = "2025-10-01 00:00:00"


def daily_summary_after(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of backfill trips picked up strictly after 2025-10-01 00:00."""
    return S.daily_trip_summary(filter_after(I.backfill_enriched(spark, root), PICKUP, DAILY_AFTER_BOUND))


# ---------------------------------------------------------------------------- landed-row checks

def _landed(spark: SparkSession, root: str) -> DataFrame:
    I.pin_utc(spark)
    return I.landed(spark, root).select(*RAW_NAMES, LANDING_MONTH)


def monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per pickup month, to spot stray and late pickups."""
    return S.monthly_counts(_landed(spark, root))


def trip_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month: repeats, stray pickups, negative times and fares, missing counts, bad totals."""
    return Q.trip_quality_profile(_landed(spark, root))


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month: records that arrive more than once and the copies they add."""
    return Q.duplicate_trip_report(_landed(spark, root))


def dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct landed record."""
    return Q.dedup_trips(_landed(spark, root))


def late_landed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips landed in a later monthly file than their pickup month."""
    return Q.late_landed_trips(_landed(spark, root))


def landing_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types of each landed table against the raw schema."""
    I.pin_utc(spark)
    tables = {path.rsplit("/", 1)[-1].removesuffix(".parquet"): spark.read.parquet(path)
              for path in I.trip_paths(root)}
    return Q.landing_schema_report(spark, tables)
