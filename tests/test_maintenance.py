"""Upkeep of stored tables: files survive the round trip, bad input changes nothing, a second run changes nothing."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farebox.operators.scd2 import InvalidSnapshotError, zone_history
from farebox.plans import inputs as I
from farebox.plans import maintenance as M
from farebox.plans.lakehouse import Lakehouse
from farebox.plans.pipeline import TripInputs, backfill, read_bronze, read_enriched, read_zones, write_bronze
from farebox.sources.zones import read_zone_csv, write_zone_csv


@pytest.fixture()
def lake(spark):
    name = uuid.uuid4().hex[:8]
    return Lakehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}", f"m{name}_")


def _zone_rows(spark, *rows):
    return spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")


def test_zone_file_keeps_values(spark, tmp_path):
    rows = [("1", None, "", " outer "), ("2", 'say "hi", twice', "a,b", "N/A"), ("3", "Zoë \\ ß", "two\nlines", '"'),
            ("4", '""', "back\\", None), (None, None, None, None)]
    write_zone_csv(_zone_rows(spark, *rows), str(tmp_path / "zones"))
    assert {tuple(r) for r in read_zone_csv(spark, str(tmp_path / "zones")).collect()} == set(rows)


def test_zone_file_refresh_keeps_closed_versions_and_rejects_bad_files(spark, lake, tmp_path):
    def file(name, *rows):
        write_zone_csv(_zone_rows(spark, *rows), str(tmp_path / name))
        return str(tmp_path / name)

    M.load_zone_file(lake, file("a", ("1", "b", "old", None), ("2", "b", "same", None)), "2026-01-10")
    after = M.refresh_zones_from_file(lake, file("b", ("1", "b", "new", None), ("3", "b", "added", None)), "2026-02-15")
    assert sorted((r.location_id, r.zone, r.end_date is None) for r in after.collect()) == [
        (1, "new", True), (1, "old", False), (2, "same", True), (3, "added", True)]
    for bad in ([], [("1", "b", "x", None), ("1", "b", "y", None)], [(" ", "b", "x", None)], [("one", "b", "x", None)]):
        with pytest.raises(InvalidSnapshotError):
            M.refresh_zones_from_file(lake, file(f"bad{len(bad)}", *bad), "2026-03-15")
    with pytest.raises(ValueError):
        M.refresh_zones_from_file(lake, str(tmp_path / "a"), "2026-01-31")
    assert read_zones(lake).count() == 4


def test_missing_month_folder_leaves_bronze_unchanged(spark, lake, sf0001):
    write_bronze(lake, I.landed(spark, sf0001), I.BACKFILL_AT)
    before = read_bronze(lake).count()
    with pytest.raises(AnalysisException):
        M.load_month_folder(lake, f"{lake.root}/landing", "2026-02-15", I.BACKFILL_AT)
    assert read_bronze(lake).count() == before


def test_late_trips_and_renamed_zones_are_brought_up_to_date_once(spark, lake, sf0001):
    inputs = I.trip_inputs(spark, sf0001)
    on_time = inputs.landed.filter("landing_month <= date_format(tpep_pickup_datetime, 'yyyy-MM')")
    zones = zone_history(inputs.snapshots.filter("snapshot_date < '2025-11-01'"))
    backfill(lake, TripInputs(on_time, None), "2025-09-01", "2025-12-01", zones, I.BACKFILL_AT)
    lake.overwrite(zone_history(inputs.snapshots), "silver", "zones")

    trips = read_enriched(lake).count()
    assert M.reenrich_renamed_zones(lake).agg(F.sum("renamed")).first()[0] > 0
    assert M.reenrich_renamed_zones(lake).agg(F.sum("renamed"), F.sum("trips")).first() == (0, trips)
    now = {r[0] for r in read_zones(lake).filter("end_date is null").select("zone").collect()} | {None}
    assert {r[0] for r in read_enriched(lake).select("pu_zone").distinct().collect()} <= now

    write_bronze(lake, inputs.landed.filter("landing_month between '2025-09' and '2025-12'"), I.BACKFILL_AT)
    gained = M.recover_late_trips(lake).agg(F.sum(F.expr("trips_after - trips_before"))).first()[0]
    assert gained > 0
    assert M.recover_late_trips(lake).count() == 0
