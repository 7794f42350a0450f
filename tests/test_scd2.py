"""SCD2 zone history: merge steps, laws, rejection of bad keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.scd2 import (
    InvalidSnapshotError, conform_zones, require_valid_keys, scd2_apply, scd2_changed_keys, scd2_initial,
    snapshot_key_report, zone_change_log, zone_history, zones_as_of,
)

SCHEMA = "LocationID string, Borough string, Zone string, service_zone string, snapshot_date date"


def snaps(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_value_going_a_b_a_gives_three_versions_one_open(spark):
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    df = snaps(spark, [("1", "X", "A", "s", d1), ("1", "X", "B", "s", d2), ("1", "X", "A", "s", d3)])
    for null_safe in (True, False):
        hist = zone_history(df, null_safe=null_safe).orderBy("effective_date").collect()
        assert [r.zone for r in hist] == ["A", "B", "A"]
        assert sum(r.end_date is None for r in hist) == 1
        assert hist[0].end_date == hist[1].effective_date


def test_missing_key_stays_open_and_new_key_opens(spark):
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    df = snaps(spark, [("1", "X", "A", "s", d1), ("2", "Y", "B", None, d1),
                       ("2", "Y", "B", None, d2), ("3", "Z", "C", "s", d2),
                       ("1", "X", "A", "s", d3), ("2", "Y", "B", None, d3), ("3", "Z", "C", "s", d3)])
    hist = {r.location_id: r for r in zone_history(df).collect()}
    assert len(hist) == 3 and all(r.end_date is None for r in hist.values())
    assert hist[3].effective_date.date() == d2


def test_null_to_value_is_a_change_only_when_null_safe(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    df = snaps(spark, [("5", "X", "A", None, d1), ("5", "X", "A", "Airport", d2)])
    assert zone_history(df, null_safe=True).count() == 2
    assert zone_history(df, null_safe=False).count() == 1


def test_case_and_trailing_space_changes_count(spark):
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    df = snaps(spark, [("7", "X", "Park", "s", d1), ("7", "X", "park", "s", d2), ("7", "X", "park ", "s", d3)])
    assert zone_history(df).count() == 3


def test_reapplying_a_snapshot_changes_nothing(spark):
    d1 = dt.date(2025, 1, 1)
    snap = conform_zones(snaps(spark, [("1", "X", "A", None, d1), ("2", "Y", "B", "s", d1)]))
    dim = scd2_initial(snap, "2025-01-01T00:00:00")
    again = scd2_apply(dim, snap, "2025-02-01T00:00:00", null_safe=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))
    assert scd2_changed_keys(dim, snap, null_safe=True).count() == 0


def test_empty_snapshot_changes_nothing(spark):
    d1 = dt.date(2025, 1, 1)
    snap = conform_zones(snaps(spark, [("1", "X", "A", None, d1)]))
    dim = scd2_initial(snap, "2025-01-01T00:00:00")
    empty = snap.limit(0)
    assert sorted(map(tuple, scd2_apply(dim, empty, "2025-02-01T00:00:00").collect())) == \
        sorted(map(tuple, dim.collect()))


@pytest.mark.parametrize("bad", [None, "  ", "12a", "99999999999"])
def test_bad_keys_reject_the_snapshot(spark, bad):
    d1 = dt.date(2025, 1, 1)
    df = snaps(spark, [("1", "X", "A", "s", d1), (bad, "Y", "B", "s", d1)])
    with pytest.raises(InvalidSnapshotError):
        require_valid_keys(df)
    assert zone_history(df).count() == 0


def test_repeated_key_counts_as_integers(spark):
    d1 = dt.date(2025, 1, 1)
    df = snaps(spark, [(" 7", "X", "A", "s", d1), ("7", "X", "A", "s", d1), ("8", "Y", "B", "s", d1)])
    report = snapshot_key_report(df).first()
    assert (report.rows, report.blank_keys, report.bad_keys, report.repeated_keys, report.valid) == (3, 0, 0, 1, False)


def test_history_laws_on_real_snapshots(spark, sf001):
    from farebox.plans.inputs import snapshots
    hist = zone_history(snapshots(spark, sf001))
    assert hist.filter(F.col("end_date").isNull()).groupBy("location_id").count().filter("count > 1").count() == 0
    rows = hist.collect()
    by_key: dict[int, list] = {}
    for r in rows:
        by_key.setdefault(r.location_id, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.effective_date)
        for a, b in zip(versions, versions[1:]):
            assert a.end_date == b.effective_date
    assert zone_change_log(hist).count() == len(rows) - len(by_key)
    valid_at = zones_as_of(hist, "2025-10-15T00:00:00")
    assert valid_at.count() == valid_at.select("location_id").distinct().count()


def _fold_in_python(rows):
    """Brute force: apply valid snapshots in date order, a change needing non-NULL values on both sides."""
    by_date: dict = {}
    for r in rows:
        by_date.setdefault(r.snapshot_date, []).append(r)
    history: dict[int, list[dict]] = {}
    for day in sorted(by_date):
        snap = by_date[day]
        keys = [r.LocationID.strip() if r.LocationID is not None else "" for r in snap]
        if any(not k.lstrip("+-").isdigit() for k in keys) or len({int(k) for k in keys}) != len(keys):
            continue
        at = dt.datetime(day.year, day.month, day.day)
        for key, r in zip(keys, snap):
            values = (r.Borough, r.Zone, r.service_zone)
            versions = history.setdefault(int(key), [])
            if not versions:
                versions.append({"values": values, "start": at, "end": None})
                continue
            current = versions[-1]
            if any(a is not None and b is not None and a != b for a, b in zip(current["values"], values)):
                current["end"] = at
                versions.append({"values": values, "start": at, "end": None})
    return sorted((k, *v["values"], v["start"], v["end"]) for k, vs in history.items() for v in vs)


def test_null_blind_history_matches_a_python_fold(spark, sf001):
    from farebox.plans.inputs import snapshots
    snaps = snapshots(spark, sf001)
    got = sorted((r.location_id, r.borough, r.zone, r.service_zone, r.effective_date, r.end_date)
                 for r in zone_history(snaps, null_safe=False).collect())
    assert got == _fold_in_python(snaps.collect())
