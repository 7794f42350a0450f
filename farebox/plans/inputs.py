"""Where a job finds its inputs and keeps its tables, and the fixed run parameters.

A data folder holds the landed trip tables (``trip_records`` in the current
file layout and ``trip_records_legacy`` in the older one), the zone
snapshots and the load log, each as a Parquet file or folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from farebox.functions.time import month_bounds
from farebox.operators.cleanse import PICKUP, cleanse_trips, filter_range, stamp_processed
from farebox.operators.enrich import enrich_trips, open_versions
from farebox.operators.scd2 import conform_zones, require_valid_keys, scd2_initial
from farebox.operators.summaries import daily_trip_summary
from farebox.plans.lakehouse import Lakehouse
from farebox.plans.pipeline import TripInputs
from farebox.sources.landed import read_landed
from farebox.sources.load_log import read_load_log
from farebox.sources.zones import read_zone_snapshots

TRIP_TABLES = ("trip_records.parquet", "trip_records_legacy.parquet")
ZONE_SNAPSHOTS = "zone_snapshots.parquet"
LOAD_LOG = "load_log.parquet"

# The historical backfill: pickups of June to November 2025, zones from the
# 2025-11-01 lookup, every table stamped with one load time.
BACKFILL_START = "2025-06-01 00:00:00"
BACKFILL_END = "2025-12-01 00:00:00"
BACKFILL_SNAPSHOT = "2025-11-01"
BACKFILL_AT = "2026-01-10T00:00:00+00:00"


def pin_utc(spark: SparkSession) -> None:
    """Run with UTC session time so system instants and dates never shift."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def trip_paths(root: str) -> list[str]:
    return [f"{root.rstrip('/')}/{name}" for name in TRIP_TABLES]


def landed(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Every landed trip row of both file layouts, in the raw schema with ``landing_month``."""
    return read_landed(spark, trip_paths(root), where)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_zone_snapshots(spark, f"{root.rstrip('/')}/{ZONE_SNAPSHOTS}")


def load_log(spark: SparkSession, root: str) -> DataFrame:
    return read_load_log(spark, f"{root.rstrip('/')}/{LOAD_LOG}")


def trip_inputs(spark: SparkSession, root: str) -> TripInputs:
    pin_utc(spark)
    return TripInputs(landed(spark, root), snapshots(spark, root))


def job_lakehouse(spark: SparkSession, name: str) -> Lakehouse:
    """A fresh table root for one job run under the session's warehouse folder.

    The warehouse folder is the cluster's shared storage for managed tables;
    each run gets its own subfolder so concurrent or repeated runs do not
    overwrite each other's tables.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Lakehouse(spark, f"{base}/farebox/{name}-{uuid.uuid4().hex[:12]}")


# ------------------------------------------------------------------ backfill rows, derived lazily

def snapshot_rows(spark: SparkSession, root: str, snapshot_date: str) -> DataFrame:
    snaps = snapshots(spark, root)
    return snaps.filter(snaps.snapshot_date == snapshot_date)


def backfill_zones(spark: SparkSession, root: str) -> DataFrame:
    """The backfill's zone table: one snapshot, every row open from the load time."""
    snap = snapshot_rows(spark, root, BACKFILL_SNAPSHOT)
    require_valid_keys(snap)
    return scd2_initial(conform_zones(snap), BACKFILL_AT)


def all_cleansed(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed rows of every landed trip, whenever it was picked up."""
    pin_utc(spark)
    return cleanse_trips(stamp_processed(landed(spark, root), BACKFILL_AT))


def backfill_cleansed(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Cleansed rows of the backfill: pickups in June to November 2025."""
    pin_utc(spark)
    raw = stamp_processed(landed(spark, root, where), BACKFILL_AT)
    return cleanse_trips(filter_range(raw, PICKUP, BACKFILL_START, BACKFILL_END))


def backfill_enriched(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Enriched rows of the backfill, named from the backfill zones; ``where`` filters the landed rows."""
    return enrich_trips(backfill_cleansed(spark, root, where), open_versions(backfill_zones(spark, root)))


def backfill_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_trip_summary(backfill_enriched(spark, root))


def month_window(month: str) -> tuple[str, str]:
    start, end = month_bounds(month)
    return start.isoformat(sep=" "), end.isoformat(sep=" ")
