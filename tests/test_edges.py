"""Edge rows: month boundaries, drifting file schemas, late rows, months already loaded.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from farebox.operators.cleanse import PICKUP, filter_after, filter_month, filter_since
from farebox.plans.lakehouse import Lakehouse
from farebox.plans.pipeline import TripInputs, read_bronze, read_cleansed, run_month, write_bronze
from farebox.schema import RAW_COLUMNS, RAW_NAMES
from farebox.sources.landed import conform_raw, scan_new_months


def _times(spark, values):
    return spark.createDataFrame([(v,) for v in values], f"{PICKUP} timestamp_ntz")


def test_month_window_edges(spark):
    start = dt.datetime(2024, 2, 1)
    rows = _times(spark, [start, dt.datetime(2024, 2, 29, 23, 59, 59, 999999), dt.datetime(2024, 3, 1), None,
                          dt.datetime(2024, 1, 31, 23, 59, 59)])
    kept = [r[0] for r in filter_month(rows, PICKUP, "2024-02").collect()]
    assert sorted(kept) == [start, dt.datetime(2024, 2, 29, 23, 59, 59, 999999)]
    assert start in [r[0] for r in filter_since(rows, PICKUP, start).collect()]
    assert start not in [r[0] for r in filter_after(rows, PICKUP, start).collect()]


def test_drifting_file_schemas_become_one_raw_schema(spark):
    older = spark.createDataFrame([(1, 2.0, 1.0, 0.5, "2025-05")],
                                  "vendorid bigint, passenger_count double, RatecodeID double, "
                                  "AIRPORT_FEE double, landing_month string")
    newer = spark.createDataFrame([(2, 3, 1, 1.75, 0.75, "extra", "2025-08")],
                                  "VendorID int, passenger_count bigint, RatecodeID bigint, Airport_fee double, "
                                  "cbd_congestion_fee double, surprise string, landing_month string")
    both = conform_raw(older).unionByName(conform_raw(newer))
    assert [(f.name, f.dataType.simpleString()) for f in both.schema.fields][:20] == RAW_COLUMNS
    rows = {r.landing_month: r for r in both.collect()}
    assert rows["2025-05"].VendorID == 1 and rows["2025-05"].passenger_count == 2
    assert rows["2025-05"].airport_fee == 0.5 and rows["2025-05"].cbd_congestion_fee is None
    assert rows["2025-08"].cbd_congestion_fee == 0.75 and "surprise" not in both.columns


def test_scan_new_months_is_empty_when_all_loaded(spark, sf0001):
    from farebox.plans import inputs as I
    landed = I.landed(spark, sf0001)
    loaded = landed.select("landing_month").distinct()
    out = scan_new_months(landed, loaded)
    assert out.count() == 0 and out.columns == landed.columns


def _trip(vendor, pickup, landing_month):
    values = {name: None for name in RAW_NAMES}
    values.update(VendorID=vendor, tpep_pickup_datetime=pickup,
                  tpep_dropoff_datetime=pickup + dt.timedelta(minutes=7), trip_distance=1.0, PULocationID=1,
                  DOLocationID=2, payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0,
                  tolls_amount=0.0, improvement_surcharge=1.0, total_amount=12.5)
    return tuple(values[n] for n in RAW_NAMES) + (landing_month,)


def test_late_row_reaches_silver_only_when_its_month_is_rerun(spark):
    schema = ", ".join(f"{n} {t}" for n, t in RAW_COLUMNS) + ", landing_month string"
    snaps = spark.createDataFrame([("1", "B", "Z1", "s", dt.date(2024, 1, 1)), ("2", "B", "Z2", "s", dt.date(2024, 1, 1))],
                                  "LocationID string, Borough string, Zone string, service_zone string, "
                                  "snapshot_date date")
    january = [_trip(1, dt.datetime(2024, 1, 10, 8), "2024-01"), _trip(2, dt.datetime(2024, 1, 20, 9), "2024-01")]
    late = [_trip(2, dt.datetime(2024, 1, 31, 23, 50), "2024-02"), _trip(1, dt.datetime(2024, 2, 3, 7), "2024-02")]
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), catalog_prefix=None)
    at = "2024-04-01T00:00:00"
    first = TripInputs(spark.createDataFrame(january, schema), snaps)
    write_bronze(lake, first.landed, at)
    run_month(lake, first, "2024-03-15", at)
    assert read_cleansed(lake, "2024-01").count() == 2
    both = TripInputs(spark.createDataFrame(january + late, schema), snaps)
    run_month(lake, both, "2024-04-15", at)
    assert read_bronze(lake).filter(F.col("landing_month") == "2024-02").count() == 2
    assert read_cleansed(lake, "2024-01").count() == 2
    assert read_cleansed(lake, "2024-02").count() == 1
    run_month(lake, both, "2024-03-15", at)
    assert read_cleansed(lake, "2024-01").count() == 3
    assert read_cleansed(lake, "2024-02").count() == 1
