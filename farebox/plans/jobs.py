"""Pipeline and zone-dimension jobs, each a function of ``(spark, data_dir)``.

Every job reads the landed tables in ``data_dir``, writes its tables under a
fresh folder of the session's warehouse, and returns what it wrote, read
back from storage.  Run parameters (dates, load times) are the documented
defaults of each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import month_of, next_month, year_month
from farebox.operators.cleanse import PICKUP, cleanse_trips, filter_month, filter_range, stamp_processed
from farebox.operators.enrich import (
    enrich_trips, enrich_trips_as_of, open_versions, zone_refresh_impact, zone_version_gaps,
)
from farebox.operators.joins import bounded_broadcast
from farebox.operators.quality import reconcile_export, split_quarantine
from farebox.operators.scd2 import (
    conform_zones, require_valid_keys, scd2_apply, scd2_changed_keys, scd2_expire, scd2_new_keys,
    scd2_new_versions, snapshot_key_report, valid_snapshots, zone_change_log, zone_history, zones_as_of,
)
from farebox.operators.summaries import layer_row_counts
from farebox.plans import inputs as I
from farebox.plans.lakehouse import Lakehouse
from farebox.plans.maintenance import load_schedule_check as schedule_check
from farebox.plans.pipeline import (
    BRONZE, ZONES, TripInputs, append_export, backfill, catch_up, finished_months, read_bronze,
    add_file_to_summary, publish_latest_revisions, read_cleansed, read_daily_revisions, read_enriched, read_export,
    read_gold, read_zones, refresh_zone_history, run_month,
    run_month_appending, write_bronze, write_export, write_initial_zones,
)
from farebox.plans.pipeline import pending_loads as pipeline_pending_loads
from farebox.schema import (
    CLEANSED_NAMES, DAILY_NAMES, ENRICHED_NAMES, EXPORT_NAMES, LANDING_MONTH, RAW_NAMES, YEAR_MONTH,
    ZONE_NAMES,
)
from farebox.sources.landed import scan_months, scan_new_months

UTC = dt.timezone.utc


# ---------------------------------------------------------------------------- bronze and silver

def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Read all landed months of both file layouts, stamp the load time, write bronze."""
    inp = I.trip_inputs(spark, root)
    lake = I.job_lakehouse(spark, "bronze_load")
    write_bronze(lake, inp.landed, I.BACKFILL_AT)
    return read_bronze(lake)


def _month_run(spark: SparkSession, root: str, name: str, as_of: str) -> Lakehouse:
    """Bronze with every landed month, then the monthly chain for ``as_of``."""
    inp = I.trip_inputs(spark, root)
    lake = I.job_lakehouse(spark, name)
    write_bronze(lake, inp.landed, I.BACKFILL_AT)
    run_month(lake, inp, as_of, I.BACKFILL_AT)
    return lake


def cleanse_month(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed trips of 2025-10, the month two months before a 2025-12-15 run."""
    lake = _month_run(spark, root, "cleanse_month", "2025-12-15")
    return read_cleansed(lake, month_of("2025-12-15", 2)).select(*CLEANSED_NAMES)


def enrich_month(spark: SparkSession, root: str) -> DataFrame:
    """Enriched trips of 2025-10 named from the current zone versions."""
    lake = _month_run(spark, root, "enrich_month", "2025-12-15")
    return read_enriched(lake, month_of("2025-12-15", 2)).select(*ENRICHED_NAMES)


def gold_daily_month(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of 2025-10's enriched trips."""
    lake = _month_run(spark, root, "gold_daily_month", "2025-12-15")
    return read_gold(lake, month_of("2025-12-15", 2)).select(*DAILY_NAMES)


# ---------------------------------------------------------------------------- backfill

def _backfill(spark: SparkSession, root: str, name: str) -> tuple[Lakehouse, DataFrame]:
    inp = I.trip_inputs(spark, root)
    lake = I.job_lakehouse(spark, name)
    # Validates the snapshot's keys, writes the zones and logs the snapshot as applied.
    write_initial_zones(lake, I.snapshot_rows(spark, root, I.BACKFILL_SNAPSHOT), I.BACKFILL_AT)
    daily = backfill(lake, inp, I.BACKFILL_START, I.BACKFILL_END, None, I.BACKFILL_AT)
    return lake, daily


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every layer for the six backfill months; returns the daily summary."""
    return _backfill(spark, root, "backfill_history")[1]


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the stored bronze, cleansed, enriched and gold tables after a backfill."""
    lake, _ = _backfill(spark, root, "layer_counts")
    return layer_row_counts({"bronze": read_bronze(lake), "cleansed": read_cleansed(lake),
                             "enriched": read_enriched(lake), "gold": read_gold(lake)})


def layer_month_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup month in each stored layer after a backfill."""
    lake, _ = _backfill(spark, root, "layer_month_reconciliation")
    parts = [
        read_bronze(lake).groupBy(year_month(PICKUP).alias(YEAR_MONTH)).agg(
            F.count(F.lit(1)).alias("total_records")).withColumn("layer", F.lit("bronze")),
        read_cleansed(lake).groupBy(YEAR_MONTH).agg(
            F.count(F.lit(1)).alias("total_records")).withColumn("layer", F.lit("cleansed")),
        read_enriched(lake).groupBy(YEAR_MONTH).agg(
            F.count(F.lit(1)).alias("total_records")).withColumn("layer", F.lit("enriched")),
        read_gold(lake).groupBy(year_month("pickup_date").alias(YEAR_MONTH)).agg(
            F.sum("total_trips").alias("total_records")).withColumn("layer", F.lit("gold")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", YEAR_MONTH, F.col("total_records").cast("bigint"))


def export_trips_json(spark: SparkSession, root: str) -> DataFrame:
    """Export the backfill's enriched trips as JSON partitioned by vendor and month."""
    lake = I.job_lakehouse(spark, "export_trips_json")
    write_export(lake, I.backfill_enriched(spark, root))
    return read_export(lake).select(*EXPORT_NAMES)


MONTHLY_AS_OF = "2026-02-15"
MONTHLY_AT = "2026-02-15T06:00:00+00:00"


def _monthly_enriched(spark: SparkSession, root: str, as_of: str, at: str) -> DataFrame:
    """The enriched rows a monthly run for ``as_of`` stores: all landed rows picked
    up in the month, named from the open versions of every snapshot up to ``as_of``."""
    I.pin_utc(spark)
    month = month_of(as_of, 2)
    raw = stamp_processed(I.landed(spark, root), at)
    cleansed = cleanse_trips(filter_month(raw, PICKUP, month))
    snaps = I.snapshots(spark, root).filter(F.col("snapshot_date") <= F.lit(dt.date.fromisoformat(as_of)))
    return enrich_trips(cleansed, open_versions(zone_history(snaps, null_safe=True)))


def export_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """After a backfill, the JSON export read back against the enriched table per vendor and month."""
    lake, _ = _backfill(spark, root, "export_reconciliation")
    return reconcile_export(read_enriched(lake), read_export(lake))


def export_trips_json_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the 2025-12 enriched trips picked up strictly after the month start to the export."""
    lake = I.job_lakehouse(spark, "export_trips_json_append")
    write_export(lake, I.backfill_enriched(spark, root))
    month = month_of(MONTHLY_AS_OF, 2)
    append_export(lake, _monthly_enriched(spark, root, MONTHLY_AS_OF, MONTHLY_AT), I.month_window(month)[0])
    return read_export(lake).select(*EXPORT_NAMES)


# ---------------------------------------------------------------------------- monthly loads

def _bootstrap_before(lake: Lakehouse, inp: TripInputs, month: str, zones_as_of: str) -> None:
    """Tables as if every month before ``month`` had been loaded and the zones
    refreshed up to ``zones_as_of``."""
    earlier = TripInputs(inp.landed.filter(F.col(LANDING_MONTH) < month), inp.snapshots)
    refresh_zone_history(lake, inp.snapshots, zones_as_of)
    first = inp.landed.agg(F.min(LANDING_MONTH)).first()[0] or month
    backfill(lake, earlier, I.month_window(first)[0], I.month_window(month)[0], None, I.BACKFILL_AT)


def monthly_load(spark: SparkSession, root: str) -> DataFrame:
    """Load 2025-12 (run date 2026-02-15) through every layer on top of the earlier months."""
    inp = I.trip_inputs(spark, root)
    lake = I.job_lakehouse(spark, "monthly_load")
    month = month_of(MONTHLY_AS_OF, 2)
    _bootstrap_before(lake, inp, month, "2025-12-31")
    return run_month(lake, inp, MONTHLY_AS_OF, MONTHLY_AT)


def monthly_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed month the load log does not show as fully loaded, oldest first."""
    inp = I.trip_inputs(spark, root)
    lake = I.job_lakehouse(spark, "monthly_catch_up")
    log = I.load_log(spark, root)
    done = sorted(r[0] for r in finished_months(log).collect())
    first_open = min([m for m in (r[0] for r in inp.landed.select(LANDING_MONTH).distinct().collect())
                      if m not in done], default=None)
    if first_open is not None:
        _bootstrap_before(lake, inp, first_open, f"{next_month(first_open, 1)}-15")
        # Months the log shows as loaded into bronze but not finished keep their bronze rows.
        stopped = (log.filter((F.col("layer") == "bronze") & (F.col("status") == "succeeded"))
                   .select(LANDING_MONTH).distinct())
        partial = inp.landed.join(bounded_broadcast(stopped), LANDING_MONTH, "left_semi").filter(
            F.col(LANDING_MONTH) >= first_open)
        lake.append(stamp_processed(partial, I.BACKFILL_AT).select(*read_bronze(lake).columns), *BRONZE,
                    partition_by=[LANDING_MONTH])
    return catch_up(lake, inp, log, dt.datetime(2026, 2, 15, 6, 0, tzinfo=UTC))


def daily_summary_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Take in landed files one after another; returns every revision of each day's figures."""
    I.pin_utc(spark)
    lake, landed = I.job_lakehouse(spark, "daily_summary_revisions"), I.landed(spark, root)
    for month in sorted(r[0] for r in landed.select(LANDING_MONTH).distinct().collect()):
        add_file_to_summary(lake, I.landed(spark, root, F.col(LANDING_MONTH) == month), month)
    publish_latest_revisions(lake)
    return read_daily_revisions(lake)


def monthly_load_appending(spark: SparkSession, root: str) -> DataFrame:
    """The older monthly chain (appends, every zone version, strict gold bound) after a backfill."""
    inp = I.trip_inputs(spark, root)
    lake, _ = _backfill(spark, root, "monthly_load_appending")
    return run_month_appending(lake, inp, MONTHLY_AS_OF, MONTHLY_AT, zone_at=dt.datetime(2026, 1, 1))


# ---------------------------------------------------------------------------- landed-month readers

def pending_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per landed month and layer, the loads no run has completed."""
    I.pin_utc(spark)
    return pipeline_pending_loads(I.landed(spark, root), I.load_log(spark, root))


def load_schedule_check(spark: SparkSession, root: str) -> DataFrame:
    """Each logged load beside the month that was due on its run date."""
    I.pin_utc(spark)
    return schedule_check(I.load_log(spark, root))


def new_months_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows of months no run has loaded into bronze."""
    I.pin_utc(spark)
    log = I.load_log(spark, root)
    loaded = log.filter((F.col("layer") == "bronze") & (F.col("status") == "succeeded")).select(LANDING_MONTH)
    return scan_new_months(I.landed(spark, root), loaded).select(*RAW_NAMES, LANDING_MONTH)


LISTED_MONTHS = ("2025-06", "2025-07", "2025-08")


def read_listed_months(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the listed landing months across both file layouts."""
    I.pin_utc(spark)
    return scan_months(I.landed(spark, root), LISTED_MONTHS).select(*RAW_NAMES, LANDING_MONTH)


QUARANTINE_FROM = "2025-05-01 00:00:00"
QUARANTINE_UNTIL = "2026-01-01 00:00:00"


def quarantine_invalid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Split landed rows into accepted and quarantined (impossible times), write both,
    return the quarantine."""
    I.pin_utc(spark)
    lake = I.job_lakehouse(spark, "quarantine_invalid_trips")
    lake.ensure_layers()
    rows = I.landed(spark, root)
    accepted, quarantined = split_quarantine(rows, QUARANTINE_FROM, QUARANTINE_UNTIL)
    lake.overwrite(accepted, "silver", "trips_accepted", partition_by=[LANDING_MONTH])
    lake.overwrite(quarantined, "silver", "trips_quarantine", partition_by=[LANDING_MONTH])
    back = lake.read("silver", "trips_quarantine").withColumn(LANDING_MONTH, F.col(LANDING_MONTH).cast("string"))
    return back.select(*RAW_NAMES, LANDING_MONTH, "reason")


# ---------------------------------------------------------------------------- zones

def _zone_job(spark: SparkSession, root: str, name: str, null_safe: bool) -> DataFrame:
    I.pin_utc(spark)
    lake = I.job_lakehouse(spark, name)
    lake.ensure_layers()
    history = zone_history(I.snapshots(spark, root), null_safe=null_safe)
    lake.overwrite(history, *ZONES)
    return read_zones(lake).select(*ZONE_NAMES)


def zone_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Versioned zone dimension from every valid snapshot in date order."""
    return _zone_job(spark, root, "zone_history", True)


def zone_history_null_blind(spark: SparkSession, root: str) -> DataFrame:
    """The zone history when a change to or from NULL alone is not seen as a change."""
    return _zone_job(spark, root, "zone_history_null_blind", False)


def zone_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """The 2025-05-01 snapshot as the first zone history, open from its date."""
    I.pin_utc(spark)
    lake = I.job_lakehouse(spark, "zone_initial_load")
    write_initial_zones(lake, I.snapshot_rows(spark, root, "2025-05-01"), "2025-05-01T00:00:00+00:00")
    return read_zones(lake).select(*ZONE_NAMES)


def zone_snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """Key checks per snapshot and whether it may be applied."""
    I.pin_utc(spark)
    return snapshot_key_report(I.snapshots(spark, root)).select(
        "snapshot_date", "rows", "blank_keys", "bad_keys", "repeated_keys", "valid")


def _history_until(spark: SparkSession, root: str, last: str) -> DataFrame:
    snaps = I.snapshots(spark, root)
    return zone_history(snaps.filter(F.col("snapshot_date") <= F.lit(dt.date.fromisoformat(last))), null_safe=True)


def zone_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Apply the 2025-11-01 snapshot to the history built up to 2025-09-01 and store it."""
    I.pin_utc(spark)
    lake = I.job_lakehouse(spark, "zone_refresh")
    lake.ensure_layers()
    lake.overwrite(_history_until(spark, root, "2025-09-01"), *ZONES)
    snap = I.snapshot_rows(spark, root, "2025-11-01")
    require_valid_keys(snap)
    nxt = scd2_apply(read_zones(lake), conform_zones(snap), "2025-11-01T00:00:00", null_safe=True)
    lake.replace(nxt, *ZONES)
    return read_zones(lake).select(*ZONE_NAMES)


def _merge_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    I.pin_utc(spark)
    snaps = I.snapshots(spark, root)
    dim = zone_history(snaps.filter(F.col("snapshot_date").isin(
        dt.date(2025, 5, 1), dt.date(2025, 7, 1))), null_safe=True)
    snap = I.snapshot_rows(spark, root, "2025-09-01")
    require_valid_keys(snap)
    return dim, conform_zones(snap)


MERGE_AT = "2025-09-01T00:00:00"


def zone_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Zone keys the 2025-09-01 snapshot closes because a tracked value changed."""
    dim, snap = _merge_inputs(spark, root)
    return scd2_changed_keys(dim, snap, null_safe=True)


def zone_expire_rows(spark: SparkSession, root: str) -> DataFrame:
    """The zone history with the open versions of changed keys closed at the run time."""
    dim, snap = _merge_inputs(spark, root)
    return scd2_expire(dim, snap, MERGE_AT, null_safe=True).select(*ZONE_NAMES)


def zone_new_versions(spark: SparkSession, root: str) -> DataFrame:
    """New open versions of the changed zone keys, from the snapshot's values."""
    dim, snap = _merge_inputs(spark, root)
    return scd2_new_versions(dim, snap, MERGE_AT, null_safe=True).select(*ZONE_NAMES)


def zone_new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Open versions for snapshot keys the zone history has never seen."""
    dim, snap = _merge_inputs(spark, root)
    return scd2_new_keys(dim, snap, MERGE_AT).select(*ZONE_NAMES)


def zones_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Zone versions valid at 2025-10-15 00:00 UTC."""
    I.pin_utc(spark)
    return zones_as_of(zone_history(I.snapshots(spark, root)), "2025-10-15T00:00:00").select(*ZONE_NAMES)


def zone_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded zone change: old and new values and when it took effect."""
    I.pin_utc(spark)
    return zone_change_log(zone_history(I.snapshots(spark, root)))


def _month_cleansed(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    I.pin_utc(spark)
    raw = stamp_processed(I.landed(spark, root), I.BACKFILL_AT)
    return cleanse_trips(filter_range(raw, PICKUP, start, end))


def enrich_trips_all_versions(spark: SparkSession, root: str) -> DataFrame:
    """2025-10 trips joined to every zone version, open and closed."""
    start, end = I.month_window("2025-10")
    trips = _month_cleansed(spark, root, start, end)
    return enrich_trips(trips, zone_history(I.snapshots(spark, root)))


def enrich_trips_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Trips of May to December 2025 named by the zone version valid at pickup."""
    trips = _month_cleansed(spark, root, "2025-05-01 00:00:00", "2026-01-01 00:00:00")
    return enrich_trips_as_of(trips, zone_history(I.snapshots(spark, root)))


def zone_version_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Per zone id: spans of pickup time where landed trips name no valid zone version."""
    I.pin_utc(spark)
    return zone_version_gaps(I.landed(spark, root), zone_history(I.snapshots(spark, root)))


def zone_refresh_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed trips per month naming a zone id the newest valid snapshot changes or adds,
    against the history of every earlier valid snapshot."""
    I.pin_utc(spark)
    snaps = valid_snapshots(I.snapshots(spark, root))
    newest = snaps.agg(F.max("snapshot_date")).first()[0]
    earlier = snaps.filter(F.col("snapshot_date") < F.lit(newest)) if newest else snaps
    latest = conform_zones(snaps.filter(F.col("snapshot_date") == F.lit(newest)) if newest else snaps)
    return zone_refresh_impact(I.landed(spark, root), zone_history(earlier), latest.drop("snapshot_date"))
