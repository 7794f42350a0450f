"""Upkeep of stored tables: ingest from files, late trips, renamed zones, repeated loads, a lost catalog.

Each job works on the tables of a :class:`Lakehouse`, replaces only the
partitions that need it, and may be run again after a stop.  Reports are
small (one row per day, month or table) and are checkpointed before the
tables that they compare are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.rounding import rounded_sum
from farebox.functions.time import instant, lagged_month, lagged_month_start, month_of, year_month
from farebox.operators.cleanse import PICKUP, stamp_processed
from farebox.operators.joins import bounded_broadcast
from farebox.operators.scd2 import (
    InvalidSnapshotError, conform_zones, require_valid_keys, scd2_apply, scd2_initial, version_changes,
)
from farebox.plans.lakehouse import Lakehouse
from farebox.plans.pipeline import (
    BRONZE, CLEANSED, ENRICHED, EXPORT, GOLD, ZONE_NAMES_USED, ZONE_SIGHTINGS, ZONES, read_bronze, read_cleansed,
    read_enriched, read_export, read_gold, read_zones, rebuild_month, refresh_zone_history, rename_month, write_bronze,
    write_initial_zones, zone_names,
)
from farebox.schema import LANDING_MONTH, YEAR_MONTH, export_schema, raw_schema
from farebox.session import ensure_checkpoint_dir
from farebox.sources.landed import read_month_folder, read_month_folders
from farebox.sources.zones import read_zone_csv


# ---------------------------------------------------------------------------- ingest from files

def load_month_folders(lake: Lakehouse, landing_root: str, before: str, at) -> None:
    """Replace bronze with every landed month folder before the month ``before``."""
    write_bronze(lake, read_month_folders(lake.spark, landing_root, before), at)


def load_month_folder(lake: Lakehouse, landing_root: str, as_of: str | dt.date, at, lag: int = 2) -> None:
    """Replace in bronze the month ``lag`` months before ``as_of``, reading that month's folder alone.

    Fails before anything is written if the folder is missing.
    """
    month = month_of(as_of, lag)
    rows = stamp_processed(read_month_folder(lake.spark, landing_root, month), at)
    lake.replace_partition(rows.select(*raw_schema().fieldNames()), *BRONZE, LANDING_MONTH, month)


def load_zone_file(lake: Lakehouse, path: str, at) -> DataFrame:
    """Replace the zone history with one lookup CSV, every row open from ``at``."""
    return write_initial_zones(lake, read_zone_csv(lake.spark, path), at)


def refresh_zones_from_file(lake: Lakehouse, path: str, at) -> DataFrame:
    """Apply a newer lookup CSV to the stored zone history at the run time ``at``.

    Changed versions close and open at ``at``; closed ones stay.  A file
    without rows or with bad keys is rejected before anything is written, as
    is a run time before the newest stored version.
    """
    snapshot = read_zone_csv(lake.spark, path)
    if snapshot.isEmpty():
        raise InvalidSnapshotError(f"the zone file {path} has no rows")
    require_valid_keys(snapshot)
    history = read_by_name(lake, ZONES)
    if not history.filter(F.col("effective_date") > instant(at)).isEmpty():
        raise ValueError(f"the zone history already holds versions that start after {at}")
    zones = conform_zones(snapshot)
    lake.append(scd2_initial(zones, at).drop("end_date"), *ZONE_SIGHTINGS)
    lake.replace(scd2_apply(history, zones, at, null_safe=True), *ZONES)
    return read_by_name(lake, ZONES)


def apply_zone_snapshot(lake: Lakehouse, snapshot: DataFrame) -> DataFrame:
    """Work one dated snapshot into the stored zone history, even if newer ones came before it.

    It takes effect at its own date.  Returns the versions that this adds,
    removes or ends at another time; none if the snapshot's keys are bad or it
    was applied before.
    """
    day = snapshot.agg(F.max("snapshot_date")).first()[0]
    if day is None:
        raise InvalidSnapshotError("the zone snapshot has no dated rows")
    ensure_checkpoint_dir(lake.spark)
    before = read_zones(lake).checkpoint()
    return version_changes(before, refresh_zone_history(lake, snapshot, day)).checkpoint()


# ---------------------------------------------------------------------------- repairs of stored months

def _daily_figures(lake: Lakehouse, months: list[str], suffix: str) -> DataFrame:
    """Trips and revenue per pickup date of the stored daily summary; a date stored twice counts twice."""
    return (read_gold(lake).filter(F.col(YEAR_MONTH).isin(months)).groupBy("pickup_date")
            .agg(F.sum("total_trips").cast("bigint").alias(f"trips_{suffix}"),
                 rounded_sum("total_revenue").alias(f"revenue_{suffix}")))


def _rebuild_and_compare(lake: Lakehouse, months: list[str]) -> DataFrame:
    """Rebuild pickup months after bronze; returns each date's figures before and after."""
    ensure_checkpoint_dir(lake.spark)
    before = _daily_figures(lake, months, "before").checkpoint()
    for month in months:
        rebuild_month(lake, month, read_zones(lake))
    return (_daily_figures(lake, months, "after").join(before, "pickup_date", "full")
            .select("pickup_date", "trips_before", "trips_after", "revenue_before", "revenue_after"))


def recover_late_trips(lake: Lakehouse) -> DataFrame:
    """Reload pickup months of which bronze holds trips that landed in later files and were never loaded.

    A month is due if it has a landed file itself, has late trips in bronze,
    and stores fewer trips than bronze holds for it.  Late trips of other
    months stay in bronze.  Returns the days that gained trips, with their
    published figures before and after; none when run again.
    """
    bronze = read_bronze(lake)
    landed = bounded_broadcast(bronze.select(F.col(LANDING_MONTH).alias(YEAR_MONTH)).distinct())
    late = F.count(F.when(F.col(YEAR_MONTH) < F.col(LANDING_MONTH), 1))
    held = (bronze.select(year_month(PICKUP).alias(YEAR_MONTH), LANDING_MONTH)
            .groupBy(YEAR_MONTH).agg(late.alias("late"), F.count(F.lit(1)).alias("held"))
            .filter("late > 0").join(landed, YEAR_MONTH, "left_semi"))
    stored = read_cleansed(lake).groupBy(YEAR_MONTH).agg(F.count(F.lit(1)).alias("stored"))
    due = held.join(stored, YEAR_MONTH, "left").filter("held > coalesce(stored, 0)")
    months = sorted(r[0] for r in due.select(YEAR_MONTH).collect())
    return _rebuild_and_compare(lake, months).fillna(0, ["trips_before"]).filter("trips_after > trips_before")


def reload_reissued_month(lake: Lakehouse, reissued: DataFrame, landing_month: str, at) -> DataFrame:
    """Replace a landed file by the one its publisher issued again, and reload every month it has trips in.

    ``reissued`` holds the new file's rows.  A pickup month is reloaded if the
    old or the new file has trips in it and a file landed for it.  Returns the
    dates whose trips or revenue change, with their published figures before
    and after; loading the same file again returns none.
    """
    def pickup_months(rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(year_month(PICKUP)).distinct().collect()}

    bronze = read_bronze(lake)
    landed = {r[0] for r in bronze.select(LANDING_MONTH).distinct().collect()} | {landing_month}
    months = pickup_months(bronze.filter(F.col(LANDING_MONTH) == landing_month)) | pickup_months(reissued)
    rows = stamp_processed(reissued.withColumn(LANDING_MONTH, F.lit(landing_month)), at)
    lake.replace_partition(rows.select(*raw_schema().fieldNames()), *BRONZE, LANDING_MONTH, landing_month)
    report = _rebuild_and_compare(lake, sorted(months & landed)).fillna(0, ["trips_before", "trips_after"])
    changed = (F.col("trips_before") != F.col("trips_after")) | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    return report.filter(changed)


def month_figures(lake: Lakehouse, month: str) -> DataFrame:
    """Trips and revenue of a pickup month in each layer, as readers find them now."""
    def figures(layer: str, rows: DataFrame, trips: Column, money: str) -> DataFrame:
        return rows.filter(F.col(YEAR_MONTH) == month).agg(
            F.coalesce(trips, F.lit(0)).cast("bigint").alias("trips"), rounded_sum(money).alias("revenue")).select(
            F.lit(layer).alias("layer"), "trips", "revenue")

    rows = F.count(F.lit(1))
    return (figures("cleansed", read_cleansed(lake), rows, "total_amount")
            .unionByName(figures("enriched", read_enriched(lake), rows, "total_amount"))
            .unionByName(figures("gold", read_gold(lake), F.sum("total_trips"), "total_revenue"))
            .unionByName(figures("export", read_export(lake), rows, "total_amount")))


def repair_appended_month(lake: Lakehouse, month: str) -> DataFrame:
    """Undo repeated loads: keep the newest load of each landing month in bronze, rebuild pickup month ``month``.

    Loads are told apart by their load time, so records repeated inside one
    landed file stay.  Returns each date's figures before and after.
    """
    loads = read_bronze(lake).groupBy(LANDING_MONTH).agg(
        F.max("processed_timestamp").alias("newest"), F.min("processed_timestamp").alias("oldest"))
    repeated = sorted(r[0] for r in loads.filter("newest > oldest").select(LANDING_MONTH).collect())
    ensure_checkpoint_dir(lake.spark)
    for landing_month in repeated:
        rows = read_bronze(lake).filter(F.col(LANDING_MONTH) == landing_month)
        newest = rows.agg(F.max("processed_timestamp").alias("processed_timestamp"))
        kept = rows.join(F.broadcast(newest), "processed_timestamp", "left_semi").select(*rows.columns)
        lake.replace_partition(kept, *BRONZE, LANDING_MONTH, landing_month)
    return _rebuild_and_compare(lake, [month]).filter("trips_after is not null")


def reenrich_renamed_zones(lake: Lakehouse) -> DataFrame:
    """Bring the zone names of stored trips up to date with the open zone versions.

    The names that each month was enriched with are on record, so renamed
    ids are found without comparing trips: one scan of the cleansed ids
    counts the trips concerned, and only their months are written again.  A
    month without a record counts as unnamed.  Returns, per stored month,
    its trips and how many had a pickup, a dropoff or either renamed.
    """
    trips = (read_cleansed(lake).groupBy(YEAR_MONTH, "pu_location_id", "do_location_id")
             .agg(F.count(F.lit(1)).alias("n")))
    months = sorted(r[0] for r in read_cleansed(lake).select(YEAR_MONTH).distinct().collect())
    used = lake.read(*ZONE_NAMES_USED).withColumn(YEAR_MONTH, F.col(YEAR_MONTH).cast("string")).alias("used")
    now = zone_names(read_zones(lake), months).alias("now")
    same = F.col("used.zone").eqNullSafe(F.col("now.zone")) & F.col("used.borough").eqNullSafe(F.col("now.borough"))
    renamed = used.join(now, [YEAR_MONTH, "location_id"], "full").filter(~same).select(YEAR_MONTH, "location_id")

    def flag(end: str) -> DataFrame:
        return bounded_broadcast(renamed.select(YEAR_MONTH, F.col("location_id").alias(f"{end}_location_id"),
                                                F.lit(True).alias(f"{end}_renamed")))

    def total(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(0)).cast("bigint")

    pickup, dropoff = (F.coalesce(f"{end}_renamed", F.lit(False)) for end in ("pu", "do"))
    ensure_checkpoint_dir(lake.spark)
    report = (trips.join(flag("pu"), [YEAR_MONTH, "pu_location_id"], "left")
              .join(flag("do"), [YEAR_MONTH, "do_location_id"], "left")
              .groupBy(YEAR_MONTH)
              .agg(total(F.lit(True)).alias("trips"), total(pickup).alias("pickup_renamed"),
                   total(dropoff).alias("dropoff_renamed"), total(pickup | dropoff).alias("renamed"))
              .checkpoint())
    for row in report.filter("renamed > 0").select(YEAR_MONTH).collect():
        rename_month(lake, row[0], read_zones(lake))
    return report


# ---------------------------------------------------------------------------- catalog

def read_by_name(lake: Lakehouse, table: tuple[str, str]) -> DataFrame:
    """A stored table as its readers find it, by name in the catalog."""
    return lake.spark.table(f"`{lake.database(table[0])}`.`{table[1]}`")


PARTITIONED_BY = {BRONZE: [LANDING_MONTH], CLEANSED: [YEAR_MONTH], ZONES: [], ENRICHED: [YEAR_MONTH],
                  GOLD: [YEAR_MONTH], EXPORT: ["vendor", YEAR_MONTH]}


def rebuild_catalog(lake: Lakehouse) -> DataFrame:
    """Register every stored table again from its files, with all partitions, then read each by name.

    Returns per table its rows, its months (landing months for bronze, pickup
    months otherwise) and its revenue.
    """
    for table, partitions in PARTITIONED_BY.items():
        if table == EXPORT:
            lake.register(*table, fmt="json", schema=export_schema(), partition_by=partitions)
            continue
        stored = lake.read(*table)
        schema = stored.withColumns({p: F.col(p).cast("string") for p in partitions}).schema
        lake.register(*table, schema=schema, partition_by=partitions)

    def figures(label: str, table: tuple[str, str], month: Column, revenue: Column) -> DataFrame:
        return read_by_name(lake, table).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(month).alias("months"), revenue.alias("revenue"),
        ).select(F.lit(label).alias("layer"), "row_count", "months", "revenue")

    money, by_pickup = rounded_sum("total_amount"), F.col(YEAR_MONTH)
    zones = read_by_name(lake, ZONES).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("zones").alias("layer"), "row_count", F.lit(None).cast("bigint").alias("months"),
        F.lit(None).cast("double").alias("revenue"))
    return (figures("bronze", BRONZE, F.col(LANDING_MONTH), money)
            .unionByName(figures("cleansed", CLEANSED, by_pickup, money))
            .unionByName(zones)
            .unionByName(figures("enriched", ENRICHED, by_pickup, money))
            .unionByName(figures("gold", GOLD, by_pickup, rounded_sum("total_revenue")))
            .unionByName(figures("export", EXPORT, by_pickup, money)))


# ---------------------------------------------------------------------------- schedule

def load_schedule_check(log: DataFrame, lag: int = 2) -> DataFrame:
    """Each logged run beside the month that its run date was due to load, ``lag`` months back.

    ``months_behind`` is 0 on schedule, positive if an older month was loaded,
    negative if a newer one, and NULL if the logged month is no ``yyyy-MM``.
    """
    run_date = F.date_from_unix_date(F.floor(F.unix_seconds("started_at") / 86400).cast("int"))  # in UTC
    runs = (log.dropDuplicates(["run_id"])
            .withColumn("run_date", run_date)
            .withColumn("due_month", lagged_month("run_date", lag))
            .withColumn("due_month_start", lagged_month_start("run_date", lag)))

    def months(col: str) -> Column:
        return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int")

    valid = F.col(LANDING_MONTH).rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")
    return runs.select("run_id", LANDING_MONTH, "layer", "run_date", "due_month", "due_month_start",
                       F.when(valid, months("due_month") - months(LANDING_MONTH)).alias("months_behind"))
