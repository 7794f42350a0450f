"""Tables as readers find them: by name in the catalog, with a valid zone history, from repeatable samples."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.operators.enrich import enrich_trips_as_of
from farebox.operators.scd2 import InvalidSnapshotError
from farebox.plans import analytics, inputs as I, pipeline
from farebox.plans.lakehouse import Lakehouse
from farebox.plans.pipeline import (
    BRONZE, CLEANSED, ENRICHED, EXPORT, GOLD, ZONE_LOG, ZONES, backfill, refresh_zone_history, run_month, write_initial_zones,
)
from farebox.schema import export_schema


@pytest.fixture(scope="module")
def lake(spark, sf0001):
    """A backfill followed by the monthly load of 2025-12, with the catalog on."""
    inputs, name = I.trip_inputs(spark, sf0001), uuid.uuid4().hex[:8]
    lake = Lakehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}", f"t{name}_")
    write_initial_zones(lake, I.snapshot_rows(spark, sf0001, "2025-11-01"), I.BACKFILL_AT)
    backfill(lake, inputs, I.BACKFILL_START, I.BACKFILL_END, None, I.BACKFILL_AT)
    lake.after_backfill = {t: _by_name(lake, t).count() for t in (BRONZE, CLEANSED, ENRICHED, GOLD, EXPORT)}
    run_month(lake, inputs, "2026-02-15", "2026-02-15T06:00:00")
    return lake


def _by_name(lake, table):
    return lake.spark.table(f"`{lake.database(table[0])}`.`{table[1]}`")


def test_tables_read_by_name_hold_all_rows(lake):
    assert all(lake.after_backfill.values())
    for table in (BRONZE, CLEANSED, ENRICHED, GOLD, ZONES, EXPORT):
        fmt = "json" if table == EXPORT else "parquet"
        assert _by_name(lake, table).count() == lake.read(*table, fmt=fmt).count() > 0


def test_trip_tables_are_stored_compactly(lake):
    for table in (BRONZE, CLEANSED, ENRICHED):
        assert all(path.endswith(".zstd.parquet") for path in lake.read(*table).inputFiles())


def test_no_zone_version_ends_before_it_starts(lake, spark, sf0001):
    zones = lake.read(*ZONES)
    assert zones.filter("end_date < effective_date").count() == 0
    assert zones.filter("end_date is null").groupBy("location_id").count().filter("count > 1").count() == 0
    # A run that stopped after writing the zones, but before logging the snapshot, is repeated.
    before = sorted(map(repr, zones.collect()))
    snapshots = I.snapshots(spark, sf0001)
    lake.overwrite(spark.createDataFrame([(dt.date(2025, 11, 1), dt.datetime(2026, 1, 10))],
                                         "snapshot_date date, applied_at timestamp"), *ZONE_LOG)
    assert sorted(map(repr, refresh_zone_history(lake, snapshots, "2026-02-15").collect())) == before


def test_absent_snapshot_is_rejected(spark, sf0001):
    lake = Lakehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex[:8]}", None)
    with pytest.raises(InvalidSnapshotError):
        write_initial_zones(lake, I.snapshot_rows(spark, sf0001, "1999-01-01"), I.BACKFILL_AT)
    assert not lake.exists(*ZONES)


def test_sample_does_not_depend_on_file_splits(spark, sf0001):
    def sample():
        return sorted(map(repr, I.landed(spark, sf0001, analytics.K.sampled_rows(0.1, 7)).collect()))

    whole, key = sample(), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "20000")
        assert sample() == whole != []
    finally:
        spark.conf.set(key, before)


def test_forecast_covers_every_zone_and_hour(spark, sf0001):
    rows = analytics.demand_forecast_zone_hourly(spark, sf0001)
    cleansed = I.backfill_cleansed(spark, sf0001).filter("pu_location_id is not null")
    assert rows.count() == 720 * cleansed.select("pu_location_id").distinct().count()
    month = cleansed.filter(F.date_format("tpep_pickup_datetime", "yyyy-MM") == "2025-11")
    assert rows.agg(F.sum("actual_trips")).first()[0] == month.count()


def test_every_landed_trip_is_scored(spark, sf0001):
    assert analytics.fare_anomaly_scores(spark, sf0001).count() == I.landed(spark, sf0001).count()


def test_zone_at_pickup_does_not_depend_on_the_session_time_zone(spark, sf0001):
    trips = I.backfill_cleansed(spark, sf0001).limit(1).withColumns({
        "tpep_pickup_datetime": F.lit("2025-07-01 02:00:00").cast("timestamp_ntz"),
        "pu_location_id": F.lit(1), "do_location_id": F.lit(1)})
    zones = spark.sql("""
        SELECT 1 location_id, z zone, 'b' borough, 's' service_zone,
               timestamp_micros(a * 1000000) effective_date, timestamp_micros(b * 1000000) end_date
        FROM VALUES ('old', 0L, 1751328000L), ('new', 1751328000L, NULL) v(z, a, b)""")  # from 2025-07-01 00:00 UTC
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set(key, zone)
            assert enrich_trips_as_of(trips, zones).first().pu_zone == "new"
    finally:
        spark.conf.set(key, before)


def test_a_run_that_dies_leaves_its_layer_in_the_log(spark, sf0001, monkeypatch):
    inputs = I.trip_inputs(spark, sf0001)
    december = pipeline.TripInputs(inputs.landed.filter("landing_month = '2025-12'"), inputs.snapshots)
    lake = Lakehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex[:8]}", None)
    log = I.load_log(spark, sf0001).limit(0)

    def killed(*args):
        raise RuntimeError("no space left")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "daily_trip_summary", killed)
        with pytest.raises(RuntimeError):
            pipeline.catch_up(lake, december, log, "2026-02-15")
    rows = lake.read(*pipeline.LOAD_LOG).orderBy("run_id").collect()
    assert [r.status for r in rows if r.layer == "gold"] == ["running", "failed"]
    assert {r.layer for r in rows if r.status == "succeeded"} == set(pipeline.LOG_LAYERS) - {"gold"}

    assert pipeline.catch_up(lake, december, log, "2026-02-15").count() == 1
    assert pipeline.catch_up(lake, december, log, "2026-02-15").count() == 0


def test_partitioned_exports_are_written_without_a_shuffle(spark):
    lake = Lakehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex[:8]}", None)
    values = {"vendor": F.concat(F.lit("v"), F.col("id") % 3), "tpep_pickup_datetime": F.expr(
        "timestamp_ntz'2025-06-01' + make_dt_interval(cast(id % 60 as int))")}
    rows = spark.range(0, 300, 1, 2).select("id", *[
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in export_schema() if f.name != "year_month"])
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "export")
    try:
        pipeline.write_export(lake, rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)
    written = pipeline.read_export(lake).groupBy("vendor", "year_month").count().collect()
    assert len(written) == 6 and sum(r["count"] for r in written) == 300
