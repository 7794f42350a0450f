"""Readers see a month's old rows until all new ones are written, and each root's tables by its own names."""

from __future__ import annotations

import itertools
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.operators.scd2 import version_changes, zone_history
from farebox.plans import inputs as I
from farebox.plans import maintenance as M
from farebox.plans.lakehouse import Lakehouse
from farebox.plans.pipeline import ZONES, read_zones, refresh_zone_history, write_initial_zones


def _lake(spark, prefix="") -> Lakehouse:
    return Lakehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex[:8]}", prefix)


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def lake(spark):
    return _lake(spark, f"p{uuid.uuid4().hex[:8]}_")


def _sales(spark, *rows):
    return spark.createDataFrame(rows, "amount int, shop string, month string")


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_a_month_changes_in_all_tables_at_once(spark, lake, fmt):
    def found(name):
        by_name = spark.table(f"`{lake.database('silver')}`.`{name}`").select("amount", "shop", "month")
        schema = "amount int, shop string, month string" if fmt == "json" else None
        stored = lake.read("silver", name, fmt, schema).select("amount", "shop", "month")
        assert _rows(by_name) == _rows(stored)
        return _rows(stored)

    old = _sales(spark, (1, "a, 'b' c", "2025-01"), (2, "b", "2025-01"), (3, "b", "2025-02"))
    for name in ("one", "two"):
        lake.overwrite(old, "silver", name, ["shop", "month"], fmt)
    new = lake.publication("month", "2025-01")
    assert _rows(new.write(_sales(spark, (9, "c/d", "2025-01")), "silver", "one", ["shop", "month"], fmt)) == [(9, "c/d", "2025-01")]
    assert found("one") == found("two") == _rows(old)
    new.write(_sales(spark), "silver", "two", ["shop", "month"], fmt)
    new.publish()
    assert found("one") == [(3, "b", "2025-02"), (9, "c/d", "2025-01")] and found("two") == [(3, "b", "2025-02")]

    more = _sales(spark, (4, "c/d", "2025-01"), (5, "b", "2025-02"))
    lake.append(more, "silver", "one", ["shop", "month"], fmt)
    assert found("one") == [(3, "b", "2025-02"), (4, "c/d", "2025-01"), (5, "b", "2025-02"), (9, "c/d", "2025-01")]
    lake.overwrite(old, "silver", "one", ["shop", "month"], fmt)
    assert found("one") == _rows(old)


def test_first_rows_of_a_table_may_be_published(lake, spark):
    lake.replace_partition(_sales(spark, (1, "a", "2025-01")), "silver", "new", "month", "2025-01")
    assert _rows(lake.read("silver", "new")) == [(1, "a", "2025-01")]
    assert lake.exists("silver", "new") and not lake.exists("silver", "other")


def test_a_table_may_be_replaced_by_rows_made_from_it(lake, spark):
    lake.overwrite(_sales(spark, (1, "a", "2025-01")), "silver", "all")
    for _ in range(2):
        lake.replace(lake.read("silver", "all").withColumn("amount", F.col("amount") + 1), "silver", "all")
    assert _rows(lake.read("silver", "all")) == [(3, "a", "2025-01")]
    assert spark.table(f"`{lake.database('silver')}`.`all`").first().amount == 3


def test_two_roots_never_share_names(spark, sf0001):
    first, second = _lake(spark), _lake(spark)
    M.write_initial_zones(first, I.snapshot_rows(spark, sf0001, "2025-05-01"), I.BACKFILL_AT)
    before = _rows(read_zones(first))
    M.write_initial_zones(second, I.snapshot_rows(spark, sf0001, "2026-01-01"), I.BACKFILL_AT)
    assert first.database("silver") != second.database("silver")
    assert _rows(M.read_by_name(first, ZONES)) == before != _rows(M.read_by_name(second, ZONES))
    again = Lakehouse(spark, first.root, first.catalog_prefix)
    assert _rows(M.read_by_name(again, ZONES)) == before
    assert second.catalog_prefix
    with pytest.raises(ValueError):
        _lake(spark, second.catalog_prefix).database("silver")


def test_zone_history_does_not_depend_on_the_order_of_arrival(spark, sf0001):
    snapshots = I.snapshots(spark, sf0001).checkpoint()
    days = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    wanted = _rows(zone_history(snapshots).select("location_id", "zone", "effective_date", "end_date"))
    orders = list(itertools.permutations(days))
    for order in (orders[0], orders[-1], orders[333]):
        lake = _lake(spark, None)
        for day in order:
            refresh_zone_history(lake, snapshots.filter(F.col("snapshot_date") == F.lit(day)), "2026-02-15")
        assert _rows(read_zones(lake).select("location_id", "zone", "effective_date", "end_date")) == wanted


def test_a_late_snapshot_is_reported_once(spark, sf0001):
    lake, snapshots = _lake(spark, None), I.snapshots(spark, sf0001)
    refresh_zone_history(lake, snapshots.filter("snapshot_date in ('2025-05-01', '2025-11-01')"), "2026-02-15")
    before = read_zones(lake).checkpoint()
    late = I.snapshot_rows(spark, sf0001, "2025-09-01")
    changes = M.apply_zone_snapshot(lake, late)
    assert changes.count() > 0
    assert _rows(changes) == _rows(version_changes(before, read_zones(lake)))
    assert M.apply_zone_snapshot(lake, late).count() == 0
    assert M.apply_zone_snapshot(lake, I.snapshot_rows(spark, sf0001, "2025-12-01")).count() == 0  # its keys are bad


def test_a_history_opened_at_a_load_takes_no_older_snapshot(spark, sf0001):
    lake, snapshots = _lake(spark, None), I.snapshots(spark, sf0001)
    write_initial_zones(lake, I.snapshot_rows(spark, sf0001, "2025-11-01"), I.BACKFILL_AT)
    before = _rows(read_zones(lake))
    assert _rows(refresh_zone_history(lake, snapshots.filter("snapshot_date < '2025-11-01'"), "2026-02-15")) == before
