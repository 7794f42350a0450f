"""Pipeline laws: a rerun changes nothing, other months survive, vanished vendors go."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from farebox.operators.enrich import enrich_trips
from farebox.plans import inputs as I
from farebox.plans.lakehouse import Lakehouse
from farebox.plans.pipeline import (
    TripInputs, export_rows, read_bronze, read_cleansed, read_enriched, read_export, read_gold, run_month,
    write_bronze,
)
from farebox.schema import EXPORT_NAMES


def _lake(spark) -> Lakehouse:
    return Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), catalog_prefix=None)


def _snapshot(lake: Lakehouse) -> dict[str, list]:
    tables = {"bronze": read_bronze(lake).drop("processed_timestamp"), "cleansed": read_cleansed(lake),
              "enriched": read_enriched(lake), "gold": read_gold(lake), "export": read_export(lake)}
    return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}


def test_rerunning_a_month_changes_nothing(spark, sf0001):
    inp = I.trip_inputs(spark, sf0001)
    lake = _lake(spark)
    write_bronze(lake, inp.landed, I.BACKFILL_AT)
    run_month(lake, inp, "2025-12-15", I.BACKFILL_AT)
    first = _snapshot(lake)
    run_month(lake, inp, "2025-12-15", I.BACKFILL_AT)
    assert _snapshot(lake) == first


def test_loading_a_month_leaves_other_months(spark, sf0001):
    inp = I.trip_inputs(spark, sf0001)
    lake = _lake(spark)
    write_bronze(lake, inp.landed, I.BACKFILL_AT)
    run_month(lake, inp, "2025-11-15", I.BACKFILL_AT)
    before = {k: [r for r in v if "2025-09" in r] for k, v in _snapshot(lake).items()}
    run_month(lake, inp, "2025-12-15", I.BACKFILL_AT)
    after = {k: [r for r in v if "2025-09" in r] for k, v in _snapshot(lake).items()}
    assert before == after
    months = {r[0] for r in read_gold(lake).select("year_month").distinct().collect()}
    assert months == {"2025-09", "2025-10"}


def test_rerun_drops_a_vendor_that_left_the_month(spark, sf0001):
    inp = I.trip_inputs(spark, sf0001)
    lake = _lake(spark)
    write_bronze(lake, inp.landed, I.BACKFILL_AT)
    run_month(lake, inp, "2025-12-15", I.BACKFILL_AT)
    assert read_export(lake).filter("year_month = '2025-10' AND vendor = 'Helix'").count() > 0
    without_helix = TripInputs(inp.landed.filter(F.col("VendorID") != 7), inp.snapshots)
    write_bronze(lake, without_helix.landed, I.BACKFILL_AT)
    run_month(lake, without_helix, "2025-12-15", I.BACKFILL_AT)
    assert read_export(lake).filter("year_month = '2025-10' AND vendor = 'Helix'").count() == 0
    assert read_export(lake).filter("year_month = '2025-10'").count() == read_enriched(lake, "2025-10").count()


def test_layer_counts_agree_month_by_month(spark, sf0001):
    inp = I.trip_inputs(spark, sf0001)
    lake = _lake(spark)
    write_bronze(lake, inp.landed, I.BACKFILL_AT)
    run_month(lake, inp, "2025-12-15", I.BACKFILL_AT)
    cleansed = read_cleansed(lake, "2025-10").count()
    assert cleansed == read_enriched(lake, "2025-10").count()
    assert cleansed == read_gold(lake, "2025-10").agg(F.sum("total_trips")).first()[0]


def test_json_export_round_trip_keeps_values(spark):
    # Made-up enriched rows: odd vendor labels, microseconds, NULL fields.
    lake = _lake(spark)
    t0 = dt.datetime(2025, 10, 1, 0, 0, 0, 123456)
    rows = [("Creative Mobile Technologies, LLC", t0, t0 + dt.timedelta(minutes=3), 3, None, 1.25, "JFK", None,
             "Cash ", 10.0, 0.5, 0.5, 0.0, 0.0, 1.0, 12.0, None, None, 0.75,
             dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc), None, None, "Zone, with comma", "Borough"),
            ("Myle Technologies Inc ", t0, t0, 0, 2, 0.0, "Unknown", "N", "NULL", -5.0, 0.0, 0.0, 0.0, 0.0, 0.0,
             -5.0, 2.5, 1.75, None, dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc), "Ørsted", None, None, None)]
    from farebox.schema import enriched_schema
    df = spark.createDataFrame(rows, enriched_schema())
    lake.overwrite(export_rows(df), "export", "trips_export", partition_by=["vendor", "year_month"], fmt="json")
    back = read_export(lake).select(*EXPORT_NAMES)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, export_rows(df).collect()))


def test_json_export_is_stored_compressed(spark):
    lake = _lake(spark)
    rows = spark.range(2000).selectExpr("id as a_rather_long_field_name", "'2025-10' as year_month")  # made up
    lake.overwrite(rows, "export", "trips_export", partition_by=["year_month"], fmt="json")
    files = [path for path in Path(lake.path("export", "trips_export")).rglob("part-*")]
    assert files and sum(path.stat().st_size for path in files) < 2000 * len('{"a_rather_long_field_name":1}') / 4
    assert lake.read("export", "trips_export", "json", rows.schema).agg(F.sum("a_rather_long_field_name")).first()[0] == 1999000


def test_unknown_and_null_locations_keep_the_trip(spark):
    zones = spark.createDataFrame([(1, "A", "Zone A", "s")], "location_id int, borough string, zone string, "
                                  "service_zone string")
    from farebox.schema import CLEANSED_NAMES
    trips = spark.createDataFrame([(1, 999), (None, 1)], "pu_location_id int, do_location_id int")
    for c in CLEANSED_NAMES:
        if c not in trips.columns:
            trips = trips.withColumn(c, F.lit(None).cast("string"))
    out = enrich_trips(trips.select(*CLEANSED_NAMES), zones).collect()
    assert len(out) == 2
    assert {(r.pu_zone, r.do_zone) for r in out} == {("Zone A", None), (None, "Zone A")}


def test_two_versions_multiply_only_on_all_versions(spark):
    from farebox.operators.enrich import open_versions
    from farebox.schema import CLEANSED_NAMES
    zones = spark.createDataFrame(
        [(1, "A", "old", "s", None), (1, "A", "new", "s", None)],
        "location_id int, borough string, zone string, service_zone string, end_date timestamp")
    zones = zones.withColumn("end_date", F.when(F.col("zone") == "old", F.current_timestamp()))
    trips = spark.createDataFrame([(1, 1)], "pu_location_id int, do_location_id int")
    for c in CLEANSED_NAMES:
        if c not in trips.columns:
            trips = trips.withColumn(c, F.lit(None).cast("string"))
    trips = trips.select(*CLEANSED_NAMES)
    assert enrich_trips(trips, zones).count() == 4
    assert enrich_trips(trips, open_versions(zones)).count() == 1


def test_catch_up_resumes_after_its_own_runs(spark, sf0001):
    from farebox.plans.pipeline import catch_up
    inp = I.trip_inputs(spark, sf0001)
    lake = _lake(spark)
    log = I.load_log(spark, sf0001)
    write_bronze(lake, inp.landed.filter(F.col("landing_month") <= "2025-10"), I.BACKFILL_AT)
    first = {r.landing_month for r in catch_up(lake, inp, log, dt.datetime(2026, 2, 15, 6)).collect()}
    assert first == {"2025-11", "2025-12"}
    again = catch_up(lake, inp, log, dt.datetime(2026, 2, 15, 6)).collect()
    assert again == []


def test_monthly_run_after_backfill_applies_only_newer_snapshots(spark, sf0001):
    from farebox.plans.pipeline import ZONE_LOG, ZONES, backfill, write_initial_zones
    inp = I.trip_inputs(spark, sf0001)
    lake = _lake(spark)
    write_initial_zones(lake, I.snapshot_rows(spark, sf0001, "2025-11-01"), I.BACKFILL_AT)
    backfill(lake, inp, I.BACKFILL_START, I.BACKFILL_END, None, I.BACKFILL_AT).collect()
    run_month(lake, inp, "2026-02-15", "2026-02-15T06:00:00")
    applied = sorted(r[0] for r in lake.read(*ZONE_LOG).select("snapshot_date").collect())
    assert applied == [dt.date(2025, 11, 1), dt.date(2026, 1, 1)]
    zones = lake.read(*ZONES)
    assert zones.filter(F.col("end_date").isNull()).groupBy("location_id").count().filter("count > 1").count() == 0
