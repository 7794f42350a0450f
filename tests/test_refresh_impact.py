"""Zone refresh impact: trips naming keys a snapshot changes or adds, checked by brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from farebox.operators.enrich import zone_refresh_impact

HISTORY = "location_id int, borough string, zone string, service_zone string, effective_date timestamp, end_date timestamp"
SNAP = "location_id int, borough string, zone string, service_zone string"
TRIPS = "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int"


def test_impact_matches_brute_force(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1)
    history = [
        (1, "B", "One", "s", t0, t1), (1, "B", "Uno", "s", t1, None),   # open value Uno
        (2, "B", "Two", "s", t0, None),
        (3, "B", None, "s", t0, None),                                     # NULL name, open
        (4, "B", "Four", "s", t0, None),
        (6, "B", "Six", "s", t0, None),                                    # missing from the snapshot
    ]
    snap = [(1, "B", "One", "s"),        # differs from the open version: changed
            (2, "B", "Two", "s"),        # same: untouched
            (3, "B", "Three", "s"),      # NULL to a name: changed when NULL-safe
            (4, "B", "Four", "other"),   # another service class alone renames no trip
            (5, "B", "Five", "s")]       # never known: new
    trips = [(dt.datetime(2025, 4, 2), 1, 2), (dt.datetime(2025, 4, 9), 3, 1), (dt.datetime(2025, 5, 1), 5, 5),
             (dt.datetime(2025, 5, 3), 4, None), (dt.datetime(2025, 5, 3), None, 3)]
    trips += [(dt.datetime(2025, 6, 1 + i % 30), 1, 4) for i in range(100)]   # one hot zone
    out = zone_refresh_impact(spark.createDataFrame(trips, TRIPS), spark.createDataFrame(history, HISTORY),
                              spark.createDataFrame(snap, SNAP)).collect()
    got = {(r.location_id, r.change_kind, r.year_month): (r.pickup_refs, r.dropoff_refs, r.trips) for r in out}

    kinds = {1: "changed", 3: "changed", 5: "new"}
    pu, do, either = Counter(), Counter(), Counter()
    for at, p, d in trips:
        month = at.strftime("%Y-%m")
        if p in kinds:
            pu[(p, kinds[p], month)] += 1
        if d in kinds:
            do[(d, kinds[d], month)] += 1
        for z in {p, d} & set(kinds):
            either[(z, kinds[z], month)] += 1
    expected = {k: (pu[k], do[k], either[k]) for k in set(pu) | set(do)}
    assert got == expected
