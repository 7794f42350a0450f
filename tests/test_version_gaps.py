"""Zone version gaps: trip references no zone version covers, checked by brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from farebox.operators.enrich import version_gaps, zone_version_gaps

UTC = dt.timezone.utc
HISTORY = "location_id int, borough string, zone string, service_zone string, effective_date timestamp, end_date timestamp"
TRIPS = "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int"


def t(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day)


def history_rows():
    # Key 1: open from March.  Key 2: Feb-Apr, then a gap, then Jun-Aug, closed after.
    # Key 3: a version with a NULL zone name, open.
    return [
        (1, "B", "One", "s", t(3).replace(tzinfo=UTC), None),
        (2, "B", "Two", "s", t(2).replace(tzinfo=UTC), t(4).replace(tzinfo=UTC)),
        (2, "B", "Two", "s", t(6).replace(tzinfo=UTC), t(8).replace(tzinfo=UTC)),
        (3, "B", None, "s", t(1).replace(tzinfo=UTC), None),
    ]


def trip_rows():
    rows = [
        (t(1, 5), 1, 2),        # 1 before its first version, 2 before its first version
        (t(3, 1), 1, 1),        # both covered, on the exact start instant
        (t(4, 1), 2, 3),        # 2 in its gap from its exact end instant, 3 covered
        (t(5, 20), 2, None),    # 2 in its gap, NULL dropoff is no reference
        (t(6, 1), 2, 99),       # 2 covered again, 99 never known
        (t(9, 30), 2, 3),       # 2 after its last version
        (t(9, 30), 2, 3),       # repeated record counts again
        (t(9, 30), None, 99),   # NULL pickup id, 99 never known
    ]
    # One hot zone holding most references, every one of them in the after-last gap.
    rows += [(t(10, 1 + i % 28), 2, 3) for i in range(200)]
    return rows


def brute_force(history, trips):
    versions = defaultdict(list)
    for loc, *_rest, start, end in history:
        versions[loc].append((start.replace(tzinfo=None), end.replace(tzinfo=None) if end else None))
    out = defaultdict(lambda: [0, 0, None, None])
    for at, pu, do in trips:
        for loc, is_pickup in ((pu, True), (do, False)):
            if loc is None:
                continue
            spans = sorted(versions.get(loc, []))
            if any(s <= at and (e is None or at < e) for s, e in spans):
                continue
            if not spans:
                key = (loc, "unknown_key", None, None)
            elif at < spans[0][0]:
                key = (loc, "before_first_version", None, spans[0][0])
            else:
                ends = [e for _, e in spans if e is not None and e <= at]
                later = [s for s, _ in spans if s > at]
                kind = "between_versions" if later else "after_last_version"
                key = (loc, kind, max(ends), min(later) if later else None)
            acc = out[key]
            acc[0 if is_pickup else 1] += 1
            acc[2] = at if acc[2] is None else min(acc[2], at)
            acc[3] = at if acc[3] is None else max(acc[3], at)
    return {k: tuple(v) for k, v in out.items()}


def test_gaps_match_brute_force(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    hist, trips = history_rows(), trip_rows()
    got = zone_version_gaps(spark.createDataFrame(trips, TRIPS), spark.createDataFrame(hist, HISTORY)).collect()
    naive = lambda v: v.replace(tzinfo=None) if v is not None else None
    found = {(r.location_id, r.gap_kind, naive(r.gap_start), naive(r.gap_end)):
             (r.pickup_refs, r.dropoff_refs, r.first_pickup_at, r.last_pickup_at) for r in got}
    assert len(found) == len(got)
    assert found == brute_force(hist, trips)
    assert {k[1] for k in found} == {"before_first_version", "between_versions", "after_last_version", "unknown_key"}


def test_version_gaps_of_contiguous_history_are_only_before_first(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [(5, "B", "A", "s", t(1).replace(tzinfo=UTC), t(2).replace(tzinfo=UTC)),
            (5, "B", "B", "s", t(2).replace(tzinfo=UTC), None)]
    gaps = version_gaps(spark.createDataFrame(rows, HISTORY)).collect()
    assert [(g.location_id, g.gap_kind, g._start) for g in gaps] == [(5, "before_first_version", None)]
