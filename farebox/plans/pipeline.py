"""The trip pipeline: historical backfill, monthly load, zone refresh, catch-up.

Each layer is written and read back before the next one is computed, so
every stage starts from stored files (a cut in lineage that survives lost
executors) and each table can be inspected on its own.

Tables (layer.name):

* ``bronze.trips_raw`` - landed rows in the raw schema plus load time,
  partitioned by ``landing_month``.
* ``silver.trips_cleansed`` / ``silver.trips_enriched`` - partitioned by
  pickup ``year_month``.
* ``silver.zones`` - the versioned zone dimension, and
  ``silver.zone_snapshot_log`` - the snapshot dates applied to it.
* ``silver.zone_sightings`` - what every applied snapshot said of each zone
  and from when, so that a snapshot which arrives late finds its place.
* ``silver.zone_names_used`` - per pickup ``year_month``, the zone names its
  enriched trips carry, so a later rename can be told without comparing trips.
* ``gold.daily_trip_summary`` - partitioned by ``year_month``.
* ``gold.daily_parts`` - per ``landing_month`` and pickup date, sums and counts
  from which the daily summary is made without reading trips again.
* ``export.trips_export`` - JSON partitioned by ``vendor`` then ``year_month``.
* ``ops.load_log`` - one row per month and layer run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.time import instant, month_bounds, month_of, months_between, next_month, year_month
from farebox.operators.cleanse import (
    PICKUP, cleanse_trips, filter_after, filter_month, filter_range, filter_since, stamp_processed,
)
from farebox.operators.enrich import enrich_trips, open_versions
from farebox.operators.scd2 import (
    KEY, InvalidSnapshotError, conform_zones, require_valid_keys, scd2_apply, scd2_initial, valid_snapshots, versions_of,
    zone_history,
)
from farebox.operators.summaries import daily_parts, daily_revisions, daily_trip_summary
from farebox.plans.lakehouse import Lakehouse, Publication
from farebox.session import ensure_checkpoint_dir
from farebox.schema import (
    DAILY_NAMES, EXPORT_NAMES, LANDING_MONTH, YEAR_MONTH, ZONE_TRACKED,
    export_schema, raw_schema,
)
from farebox.sources.load_log import LAYERS as LOG_LAYERS

BRONZE = ("bronze", "trips_raw")
CLEANSED = ("silver", "trips_cleansed")
ZONES = ("silver", "zones")
ZONE_LOG = ("silver", "zone_snapshot_log")
ZONE_SIGHTINGS = ("silver", "zone_sightings")
ENRICHED = ("silver", "trips_enriched")
ZONE_NAMES_USED = ("silver", "zone_names_used")
GOLD = ("gold", "daily_trip_summary")
DAILY_PARTS = ("gold", "daily_parts")
EXPORT = ("export", "trips_export")
LOAD_LOG = ("ops", "load_log")


@dataclass
class TripInputs:
    """What a run reads: landed raw rows (with ``landing_month``) and zone snapshots."""

    landed: DataFrame
    snapshots: DataFrame


# ---------------------------------------------------------------------------- readers

def read_bronze(lake: Lakehouse) -> DataFrame:
    return lake.read(*BRONZE, schema=raw_schema())


def read_cleansed(lake: Lakehouse, month: str | None = None) -> DataFrame:
    df = lake.read(*CLEANSED).withColumn(YEAR_MONTH, F.col(YEAR_MONTH).cast("string"))
    if month is not None:
        df = df.filter(F.col(YEAR_MONTH) == month)
    return df


def read_enriched(lake: Lakehouse, month: str | None = None) -> DataFrame:
    df = lake.read(*ENRICHED).withColumn(YEAR_MONTH, F.col(YEAR_MONTH).cast("string"))
    if month is not None:
        df = df.filter(F.col(YEAR_MONTH) == month)
    return df


def read_gold(lake: Lakehouse, month: str | None = None) -> DataFrame:
    df = lake.read(*GOLD).withColumn(YEAR_MONTH, F.col(YEAR_MONTH).cast("string"))
    if month is not None:
        df = df.filter(F.col(YEAR_MONTH) == month)
    return df


def read_zones(lake: Lakehouse) -> DataFrame:
    return lake.read(*ZONES)


def read_export(lake: Lakehouse) -> DataFrame:
    return lake.read(*EXPORT, fmt="json", schema=export_schema())


# ---------------------------------------------------------------------------- row shapes

def with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn(YEAR_MONTH, year_month(PICKUP))


def export_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows in export order: vendor and pickup ``year_month`` last."""
    return enriched.withColumn(YEAR_MONTH, year_month(PICKUP)).select(*EXPORT_NAMES)


# ---------------------------------------------------------------------------- export

EXPORT_PARTITIONS = ["vendor", YEAR_MONTH]


def write_export(lake: Lakehouse, enriched: DataFrame) -> None:
    """Replace the JSON export with ``enriched`` rows, partitioned by vendor then pickup month,
    and register it as an external table over its folder.

    Rows are not shuffled to size files: the input is clustered by month, so a
    task writes a file per vendor to few months, while a shuffle of all exported
    rows takes more disk than the export itself.
    """
    lake.ensure_layers()
    lake.overwrite(export_rows(enriched), *EXPORT, partition_by=EXPORT_PARTITIONS, fmt="json")
    lake.register(*EXPORT, fmt="json", schema=export_schema(), partition_by=EXPORT_PARTITIONS)


def append_export(lake: Lakehouse, enriched: DataFrame, after) -> None:
    """Append enriched rows picked up strictly after ``after`` to the JSON export's partitions."""
    rows = export_rows(filter_after(enriched, PICKUP, after))
    lake.append(rows, *EXPORT, partition_by=EXPORT_PARTITIONS, fmt="json")
    lake.register(*EXPORT, fmt="json", schema=export_schema(), partition_by=EXPORT_PARTITIONS)


# ---------------------------------------------------------------------------- bronze

def write_bronze(lake: Lakehouse, landed: DataFrame, at) -> None:
    """Replace bronze with every landed row, stamped with the load time."""
    lake.ensure_layers()
    bronze = stamp_processed(landed, at).select(*raw_schema().fieldNames())
    lake.overwrite(bronze, *BRONZE, partition_by=[LANDING_MONTH])


def replace_bronze_month(lake: Lakehouse, landed: DataFrame, month: str, at) -> None:
    rows = stamp_processed(landed.filter(F.col(LANDING_MONTH) == month), at)
    lake.replace_partition(rows.select(*raw_schema().fieldNames()), *BRONZE, LANDING_MONTH, month)


# ---------------------------------------------------------------------------- zones

def write_initial_zones(lake: Lakehouse, snapshot: DataFrame, at) -> DataFrame:
    """Replace the zone history with one snapshot, every row open from ``at``.

    The snapshot's keys are validated first; nothing is written if any is
    NULL, blank, malformed or repeated.
    """
    if snapshot.isEmpty():
        raise InvalidSnapshotError("the zone snapshot has no rows")
    require_valid_keys(snapshot)
    zones = scd2_initial(conform_zones(snapshot), at)
    lake.ensure_layers()
    lake.overwrite(zones, *ZONES)
    lake.overwrite(zones.drop("end_date"), *ZONE_SIGHTINGS)
    if "snapshot_date" in snapshot.columns:
        dates = snapshot.select("snapshot_date").distinct()
        lake.overwrite(dates.withColumn("applied_at", instant(at)), *ZONE_LOG)
    return read_zones(lake)


def _midnight_micros(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000


def _due_snapshots(days: list[dt.date], applied: list[dt.date], history: DataFrame, as_of: dt.date) -> dict[dt.date, int]:
    """When each snapshot takes effect, in microseconds; those that do not are left out.

    Normally at its own date, however late it arrives.  A history that was
    opened at a load time knows nothing from before: snapshots older than the
    one it was opened with say nothing new, and of those dated before the load
    the newest takes effect at ``as_of``, unless later ones follow anyway.
    """
    first, newest = history.agg(F.min(F.unix_micros("effective_date")), F.max(F.unix_micros("effective_date"))).first()
    own = {day: _midnight_micros(day) for day in days}
    if first is None or first in {_midnight_micros(day) for day in [*days, *applied]}:
        return own
    later = {day: at for day, at in own.items() if at > first}
    last = max(days, default=dt.date.min)
    if later or last <= max(applied, default=dt.date.min):
        return later
    return {last: max(newest, _midnight_micros(as_of))}


def refresh_zone_history(lake: Lakehouse, snapshots: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Bring the stored zone history up to date with every valid snapshot dated on or before ``as_of``.

    A snapshot takes effect at its date 00:00 UTC, in whatever order snapshots
    arrive: one that comes after newer ones splits the versions that its values
    contradict.  ``snapshots`` may hold the new ones alone, as what earlier ones
    said is kept.  Snapshots with bad keys are passed over.  Applying a snapshot
    again changes nothing, so a run that stopped before it was logged can be
    repeated.  The next history is staged, then replaces the stored one; the
    dates dealt with are logged.
    """
    cutoff = dt.date.fromisoformat(str(as_of)[:10])
    # Validated once and checkpointed: every later step reads these rows.
    ensure_checkpoint_dir(lake.spark)
    candidates = valid_snapshots(snapshots.filter(F.col("snapshot_date") <= F.lit(cutoff))).checkpoint()
    stored = lake.exists(*ZONES)
    applied = [r[0] for r in lake.read(*ZONE_LOG).select("snapshot_date").distinct().collect()] \
        if stored and lake.exists(*ZONE_LOG) else []
    days = sorted(r[0] for r in candidates.select("snapshot_date").distinct().collect())
    history = read_zones(lake) if stored else zone_history(candidates.limit(0))
    pending = [day for day in days if day not in applied]
    due = _due_snapshots(pending, applied, history, cutoff)
    if stored and not due:
        return read_zones(lake)

    instants = F.element_at(F.create_map(*[F.lit(v) for pair in due.items() for v in pair]), F.col("snapshot_date")) \
        if due else F.lit(None).cast("bigint")
    new = conform_zones(candidates.filter(F.col("snapshot_date").isin(list(due)))).select(
        KEY, *ZONE_TRACKED, F.timestamp_micros(instants).alias("effective_date"))
    lake.ensure_layers()
    known = [history.drop("end_date")] + ([lake.read(*ZONE_SIGHTINGS)] if stored and lake.exists(*ZONE_SIGHTINGS) else [])
    # The newest word on a key counts where several are given for one instant.
    ranked = reduce(DataFrame.unionByName, [df.withColumn("_word", F.lit(i)) for i, df in enumerate([*known, new])])
    latest = Window.partitionBy(KEY, "effective_date").orderBy(F.desc("_word"), *ZONE_TRACKED)
    sightings = ranked.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1").drop("_rank", "_word").checkpoint()
    lake.overwrite(sightings, *ZONE_SIGHTINGS)
    lake.replace(versions_of(sightings), *ZONES)
    log = lake.spark.createDataFrame([(day,) for day in due], "snapshot_date date")
    lake.append(log.withColumn("applied_at", F.current_timestamp()), *ZONE_LOG)
    return read_zones(lake)


# ---------------------------------------------------------------------------- backfill

def backfill(lake: Lakehouse, inputs: TripInputs, start, end, zones: DataFrame, at) -> DataFrame:
    """Rebuild every layer from all landed months; returns the daily summary read back.

    Bronze keeps every landed row; cleansed keeps pickups in ``[start, end)``;
    ``zones`` (a zone history) becomes the zone table, or the stored zone
    table is kept when ``zones`` is None; enrichment uses its open versions.  Every write replaces its table.
    """
    lake.ensure_layers()
    write_bronze(lake, inputs.landed, at)
    cleansed = with_pickup_month(cleanse_trips(filter_range(read_bronze(lake), PICKUP, start, end)))
    lake.overwrite(cleansed, *CLEANSED, partition_by=[YEAR_MONTH])
    if zones is not None:
        lake.overwrite(zones, *ZONES)
        lake.overwrite(zones.drop("end_date"), *ZONE_SIGHTINGS)
        lake.overwrite(lake.spark.createDataFrame([], "snapshot_date date, applied_at timestamp"), *ZONE_LOG)
    enriched = with_pickup_month(enrich_trips(read_cleansed(lake), open_versions(read_zones(lake))))
    lake.overwrite(enriched, *ENRICHED, partition_by=[YEAR_MONTH])
    lake.overwrite(zone_names(read_zones(lake), months_between(start, end)), *ZONE_NAMES_USED,
                   partition_by=[YEAR_MONTH])
    daily = daily_trip_summary(read_enriched(lake)).withColumn(YEAR_MONTH, year_month("pickup_date"))
    lake.overwrite(daily, *GOLD, partition_by=[YEAR_MONTH])
    write_export(lake, read_enriched(lake).drop(YEAR_MONTH))
    return read_gold(lake).select(*DAILY_NAMES)


# ---------------------------------------------------------------------------- monthly load

def zone_names(zones: DataFrame, months: list[str]) -> DataFrame:
    """The names that open zone versions give, one row per id and month of ``months``."""
    names = open_versions(zones).select("location_id", "zone", "borough")
    return names.withColumn(YEAR_MONTH, F.explode(F.lit(months).cast("array<string>")))


def _unlogged(layer: str) -> None:
    """Take no note of a layer's start."""


def rebuild_month(lake: Lakehouse, month: str, zones: DataFrame, landed_until: str | None = None,
                  on_layer: Callable[[str], None] = _unlogged) -> None:
    """Replace one pickup month in every layer after bronze, from the rows bronze holds now.

    Readers keep the month's old rows in every layer until all new ones are
    written; a run that dies before may simply be repeated.
    """
    new = lake.publication(YEAR_MONTH, month)
    on_layer("silver_cleansed")
    bronze = read_bronze(lake)
    if landed_until is not None:
        bronze = bronze.filter(F.col(LANDING_MONTH) <= landed_until)
    cleansed = cleanse_trips(filter_month(bronze, PICKUP, month)).withColumn(YEAR_MONTH, F.lit(month))
    enriched = _write_named(new, new.write(cleansed, *CLEANSED, [YEAR_MONTH]), zones, month, on_layer)
    _write_exported(new, enriched, on_layer)
    on_layer("gold")
    new.write(daily_trip_summary(enriched).withColumn(YEAR_MONTH, F.lit(month)), *GOLD, [YEAR_MONTH])
    new.publish()


def rename_month(lake: Lakehouse, month: str, zones: DataFrame, on_layer: Callable[[str], None] = _unlogged) -> None:
    """Replace one month's enriched and exported trips, named from the open versions of ``zones``."""
    new = lake.publication(YEAR_MONTH, month)
    _write_exported(new, _write_named(new, read_cleansed(lake, month), zones, month, on_layer), on_layer)
    new.publish()


def _write_named(new: Publication, cleansed: DataFrame, zones: DataFrame, month: str,
                 on_layer: Callable[[str], None]) -> DataFrame:
    on_layer("silver_enriched")
    new.write(zone_names(zones, [month]), *ZONE_NAMES_USED, [YEAR_MONTH])
    enriched = enrich_trips(cleansed.drop(YEAR_MONTH), open_versions(zones))
    return new.write(enriched.withColumn(YEAR_MONTH, F.lit(month)), *ENRICHED, [YEAR_MONTH])


def _write_exported(new: Publication, enriched: DataFrame, on_layer: Callable[[str], None]) -> None:
    on_layer("export")
    new.write(export_rows(enriched.drop(YEAR_MONTH)), *EXPORT, EXPORT_PARTITIONS, fmt="json")


def run_month(lake: Lakehouse, inputs: TripInputs, as_of: str | dt.date, at, lag: int = 2,
              landed_until: str | None = None, on_layer: Callable[[str], None] = _unlogged) -> DataFrame:
    """Load the month ``lag`` months before ``as_of`` through every layer.

    Bronze, cleansed, enriched, gold and export partitions of that month are
    replaced (the last four at one stroke), never appended, so rerunning with the same parameters leaves
    every table as one run does, and other months are untouched.  Cleansing
    reads all of bronze by pickup time, so rows of the month landed in
    earlier files are included; rows landed later are picked up when the
    month is rerun.  ``landed_until`` leaves out files landed after that month.  ``on_layer``
    is called with each layer's name as its load starts.  Returns the month's
    daily summary read back.
    """
    month = month_of(as_of, lag)
    lake.ensure_layers()
    on_layer("bronze")
    replace_bronze_month(lake, inputs.landed, month, at)
    zones = refresh_zone_history(lake, inputs.snapshots, as_of)

    rebuild_month(lake, month, zones, landed_until, on_layer)
    return read_gold(lake, month).select(*DAILY_NAMES)


# ---------------------------------------------------------------------------- daily summary from landed files

def add_file_to_summary(lake: Lakehouse, file: DataFrame, landing_month: str) -> None:
    """Keep the daily sums of one landed file; its trips are read once, those of earlier files not at all.

    Adding a file again replaces what it gave before.
    """
    parts = daily_parts(file.filter(F.col(LANDING_MONTH) == landing_month)).withColumn(LANDING_MONTH, F.lit(landing_month))
    lake.replace_partition(parts, *DAILY_PARTS, LANDING_MONTH, landing_month)


def read_daily_revisions(lake: Lakehouse) -> DataFrame:
    """The daily measures as they stood after each landed file, for pickup months that have a file of their own."""
    parts = lake.read(*DAILY_PARTS).withColumn(LANDING_MONTH, F.col(LANDING_MONTH).cast("string"))
    landed = parts.select(F.col(LANDING_MONTH).alias("_month")).distinct()
    return daily_revisions(parts.join(landed, year_month("pickup_date") == F.col("_month"), "left_semi"), LANDING_MONTH)


def publish_latest_revisions(lake: Lakehouse) -> None:
    """Make the last revision of every date the daily summary."""
    last = Window.partitionBy("pickup_date").orderBy(F.desc(LANDING_MONTH))
    latest = read_daily_revisions(lake).withColumn("_rank", F.row_number().over(last)).filter("_rank = 1")
    lake.overwrite(latest.select(*DAILY_NAMES).withColumn(YEAR_MONTH, year_month("pickup_date")), *GOLD, [YEAR_MONTH])


# ---------------------------------------------------------------------------- load log and catch-up

def finished_months(log: DataFrame) -> DataFrame:
    """Months with a succeeded run in every layer (later failures do not undo it)."""
    ok = log.filter(F.col("status") == "succeeded").select(LANDING_MONTH, "layer").distinct()
    return (ok.filter(F.col("layer").isin(LOG_LAYERS)).groupBy(LANDING_MONTH)
            .agg(F.count(F.lit(1)).alias("_layers"))
            .filter(F.col("_layers") == len(LOG_LAYERS)).select(LANDING_MONTH))


def pending_loads(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Per landed month and layer without a succeeded run: the latest status, or NULL.

    The month-by-layer grid is each landed month exploded over the six layer
    names; the log is reduced to one row per (month, layer) before it is
    joined.
    """
    layers = F.array(*[F.lit(name) for name in LOG_LAYERS])
    grid = landed.select(LANDING_MONTH).distinct().select(LANDING_MONTH, F.explode(layers).alias("layer"))
    entries = log.dropDuplicates(["run_id", LANDING_MONTH, "layer", "started_at", "finished_at", "status"])
    per_pair = entries.groupBy(LANDING_MONTH, "layer").agg(
        F.max(F.when(F.col("status") == "succeeded", 1).otherwise(0)).alias("_ok"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
    )
    out = grid.join(per_pair, [LANDING_MONTH, "layer"], "left")
    return (out.filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select(LANDING_MONTH, "layer", "last_status"))


class MonthLog:
    """Logs one month's run layer by layer.

    A layer gets a ``running`` row as it starts and another row as it ends, so
    a run that dies leaves its last layer ``running``.  Every row has its own run id.
    """

    def __init__(self, lake: Lakehouse, month: str):
        self.lake, self.month = lake, month
        last = lake.read(*LOAD_LOG).agg(F.max("run_id")).first()[0] if lake.exists(*LOAD_LOG) else None
        self.run_id = last or 0
        self.layer: str | None = None
        self.started: dt.datetime | None = None

    def _row(self, finished: dt.datetime | None, status: str) -> tuple:
        self.run_id += 1
        return self.run_id, self.month, self.layer, self.started, finished, status

    def start(self, layer: str) -> None:
        """End the layer before, if any, and start ``layer``."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [self._row(now, "succeeded")] if self.layer else []
        self.layer, self.started = layer, now
        self._append([*rows, self._row(None, "running")])

    def end(self, status: str = "succeeded") -> None:
        self._append([self._row(dt.datetime.now(dt.timezone.utc), status)])

    def _append(self, rows: list[tuple]) -> None:
        df = self.lake.spark.createDataFrame(rows, "run_id bigint, landing_month string, layer string, "
                                                   "started_at timestamp, finished_at timestamp, status string")
        self.lake.append(df.coalesce(1), *LOAD_LOG)


def catch_up(lake: Lakehouse, inputs: TripInputs, log: DataFrame, at, lag: int = 2) -> DataFrame:
    """Load, oldest first, every landed month the log does not show as fully loaded.

    Each month is loaded by :func:`run_month` with ``as_of`` in the month
    ``lag`` months later; partition replacement makes a month that stopped
    midway end as if loaded once.  Runs are logged to the lakehouse's own
    load log, which is read together with ``log``, so a catch-up that stops
    part way resumes with the first month it did not finish.  Returns, per
    month loaded, the stored row counts of its bronze, cleansed and enriched
    partitions and its gold days.
    """
    if lake.exists(*LOAD_LOG):
        log = log.unionByName(lake.read(*LOAD_LOG).select(*log.columns))
    done = finished_months(log)
    todo_rows = inputs.landed.select(LANDING_MONTH).distinct().join(done, LANDING_MONTH, "left_anti")
    todo = sorted(r[0] for r in todo_rows.collect())
    at_ts = dt.datetime.fromisoformat(str(at)) if not isinstance(at, dt.datetime) else at
    for month in todo:
        as_of = dt.date.fromisoformat(next_month(month, lag) + "-15")
        run_log = MonthLog(lake, month)
        run_log.start("landing")
        try:
            run_month(lake, inputs, as_of, at_ts, lag, landed_until=month, on_layer=run_log.start)
        except Exception:
            run_log.end("failed")
            raise
        run_log.end()
    spark = lake.spark
    if not todo:
        return spark.createDataFrame([], "landing_month string, bronze_rows bigint, cleansed_rows bigint, "
                                         "enriched_rows bigint, gold_days bigint")
    months = spark.createDataFrame([(m,) for m in todo], "landing_month string")
    bronze = read_bronze(lake).groupBy(LANDING_MONTH).agg(F.count(F.lit(1)).alias("bronze_rows"))
    cleansed = read_cleansed(lake).groupBy(F.col(YEAR_MONTH).alias(LANDING_MONTH)).agg(
        F.count(F.lit(1)).alias("cleansed_rows"))
    enriched = read_enriched(lake).groupBy(F.col(YEAR_MONTH).alias(LANDING_MONTH)).agg(
        F.count(F.lit(1)).alias("enriched_rows"))
    gold = read_gold(lake).groupBy(F.col(YEAR_MONTH).alias(LANDING_MONTH)).agg(
        F.count(F.lit(1)).alias("gold_days"))
    out = months
    for part in (bronze, cleansed, enriched, gold):
        out = out.join(part, LANDING_MONTH, "left")
    return out.select(LANDING_MONTH, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("bronze_rows", "cleansed_rows", "enriched_rows", "gold_days")])


# ---------------------------------------------------------------------------- the older monthly chain

def run_month_appending(lake: Lakehouse, inputs: TripInputs, as_of: str | dt.date, at, lag: int = 2,
                        zone_at=None) -> DataFrame:
    """The monthly chain with appends everywhere, kept for comparison.

    Bronze appends the month's landed rows; cleansed appends all bronze rows
    picked up in the month; the newest snapshot is applied to the zones;
    enriched appends cleansed rows from the month start on, joined to every
    zone version; gold appends the summary of enriched rows strictly after
    the month start, and the export appends them.  Rerunning duplicates
    rows, and trips at changed zones are multiplied.  Returns the appended
    daily rows.
    """
    month = month_of(as_of, lag)
    start, _ = month_bounds(month)
    rows = stamp_processed(inputs.landed.filter(F.col(LANDING_MONTH) == month), at)
    lake.append(rows.select(*raw_schema().fieldNames()), *BRONZE, partition_by=[LANDING_MONTH])

    cleansed = with_pickup_month(cleanse_trips(filter_month(read_bronze(lake), PICKUP, month)))
    lake.append(cleansed, *CLEANSED, partition_by=[YEAR_MONTH])

    cutoff = dt.date.fromisoformat(str(as_of)[:10])
    newest = valid_snapshots(inputs.snapshots.filter(F.col("snapshot_date") <= F.lit(cutoff)))
    last = newest.agg(F.max("snapshot_date")).first()[0]
    snap = conform_zones(newest.filter(F.col("snapshot_date") == F.lit(last)))
    when = zone_at if zone_at is not None else dt.datetime(last.year, last.month, last.day)
    lake.replace(scd2_apply(read_zones(lake), snap, when, null_safe=True), *ZONES)

    recent = filter_since(read_cleansed(lake).drop(YEAR_MONTH), PICKUP, start)
    enriched = with_pickup_month(enrich_trips(recent, read_zones(lake)))
    lake.append(enriched, *ENRICHED, partition_by=[YEAR_MONTH])

    # The summary has a lower bound only: every stored enriched row picked up
    # after the month's first instant, as the older chain filtered.
    stored = read_enriched(lake).drop(YEAR_MONTH)
    daily = daily_trip_summary(filter_after(stored, PICKUP, start))
    lake.append(daily.withColumn(YEAR_MONTH, year_month("pickup_date")), *GOLD, partition_by=[YEAR_MONTH])
    append_export(lake, stored, start)
    return daily.select(*DAILY_NAMES)
