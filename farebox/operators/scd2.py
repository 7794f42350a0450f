"""Versioned (SCD type 2) zone dimension without a transactional table format.

A version is open while ``end_date`` is NULL and valid on
``[effective_date, end_date)``.  A run compares a full snapshot with the
open versions: changed keys are closed at the run instant and reopened with
the snapshot's values, new keys are opened, keys missing from the snapshot
stay open and closed rows never change.  The next history is one
``unionByName`` of three joins (expire, new versions, new keys), so it is a
single result rather than a series of in-place updates.

``null_safe=True`` compares with ``<=>`` (NULL equals NULL and differs from
any value).  ``null_safe=False`` keeps the older comparison, in which a
change to or from NULL alone is not seen.

Snapshot keys are text.  A snapshot with a NULL, blank, non-integer or
repeated key is rejected whole before it can touch the history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.time import instant
from farebox.operators.joins import bounded_broadcast
from farebox.session import ensure_checkpoint_dir
from farebox.schema import ZONE_NAMES, ZONE_TRACKED

KEY = "location_id"


class InvalidSnapshotError(ValueError):
    """A zone snapshot failed key validation."""


# --------------------------------------------------------------------------- keys

def _key_text() -> Column:
    return F.trim(F.col("LocationID"))


def _parsed_key() -> Column:
    """The snapshot key as an int, or NULL when blank, malformed or out of range."""
    text = _key_text()
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def snapshot_key_report(snapshots: DataFrame) -> DataFrame:
    """Per ``snapshot_date``: rows, blank keys, malformed keys, repeated keys, valid.

    Two aggregations over the snapshot rows: first per (snapshot, key) with
    flag counts, then per snapshot.  Nothing is collected.
    """
    blank = F.col("LocationID").isNull() | (_key_text() == "")
    flagged = snapshots.select(
        "snapshot_date",
        F.when(~blank, _parsed_key()).alias("_key"),
        blank.alias("_blank"),
    )
    per_key = flagged.groupBy("snapshot_date", "_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("_blank"), 1)).alias("_blanks"),
    )
    report = per_key.groupBy("snapshot_date").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_blanks").cast("bigint").alias("blank_keys"),
        F.sum(F.when(F.col("_key").isNull(), F.col("_rows") - F.col("_blanks")).otherwise(0))
        .cast("bigint").alias("bad_keys"),
        F.count(F.when(F.col("_key").isNotNull() & (F.col("_rows") > 1), 1)).cast("bigint").alias("repeated_keys"),
    )
    valid = (F.col("blank_keys") == 0) & (F.col("bad_keys") == 0) & (F.col("repeated_keys") == 0)
    return report.withColumn("valid", valid)


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows of the snapshots whose keys all pass validation."""
    ok = snapshot_key_report(snapshots).filter("valid").select("snapshot_date")
    return snapshots.join(bounded_broadcast(ok), "snapshot_date", "left_semi")


def require_valid_keys(snapshot: DataFrame) -> None:
    """Raise :class:`InvalidSnapshotError` unless every key of ``snapshot`` is valid.

    ``snapshot`` holds raw text rows (``LocationID`` ...), one snapshot or
    several; the check runs one small aggregate.
    """
    rows = (snapshot if "snapshot_date" in snapshot.columns
            else snapshot.withColumn("snapshot_date", F.lit(None).cast("date")))
    bad = snapshot_key_report(rows).filter(~F.col("valid")).collect()
    if bad:
        details = "; ".join(f"{r['snapshot_date']}: blank={r['blank_keys']} bad={r['bad_keys']} "
                            f"repeated={r['repeated_keys']}" for r in bad)
        raise InvalidSnapshotError(f"zone snapshot rejected ({details})")


def conform_zones(snapshot: DataFrame) -> DataFrame:
    """Snapshot text rows to ``location_id int, borough, zone, service_zone``."""
    cols = [_parsed_key().alias(KEY), F.col("Borough").alias("borough"),
            F.col("Zone").alias("zone"), F.col("service_zone")]
    if "snapshot_date" in snapshot.columns:
        cols.append(F.col("snapshot_date"))
    return snapshot.select(*cols)


# --------------------------------------------------------------------------- merge steps

def _at(at) -> Column:
    return at if isinstance(at, Column) else instant(at)


def scd2_initial(snap: DataFrame, at) -> DataFrame:
    """Open every snapshot row at ``at``."""
    return snap.select(KEY, *ZONE_TRACKED,
                       _at(at).alias("effective_date"),
                       F.lit(None).cast("timestamp").alias("end_date"))


def _differs(left: DataFrame, right: DataFrame, null_safe: bool) -> Column:
    if null_safe:
        parts = [~left[c].eqNullSafe(right[c]) for c in ZONE_TRACKED]
    else:
        parts = [F.coalesce(left[c] != right[c], F.lit(False)) for c in ZONE_TRACKED]
    return reduce(lambda a, b: a | b, parts)


def scd2_changed_keys(dim: DataFrame, snap: DataFrame, null_safe: bool = False) -> DataFrame:
    """Keys whose open version differs from the snapshot in a tracked value."""
    open_rows = dim.filter(F.col("end_date").isNull()).alias("o")
    s = snap.select(KEY, *ZONE_TRACKED).alias("s")
    cond = (F.col(f"o.{KEY}") == F.col(f"s.{KEY}")) & _differs(open_rows, s, null_safe)
    return open_rows.join(s, cond, "left_semi").select(KEY).distinct()


def scd2_expire(dim: DataFrame, snap: DataFrame, at, null_safe: bool = False) -> DataFrame:
    """The history with the open versions of changed keys closed at ``at``."""
    return _expire(dim, scd2_changed_keys(dim, snap, null_safe), at)


def _expire(dim: DataFrame, changed: DataFrame, at) -> DataFrame:
    out = dim.join(changed.withColumn("_changed", F.lit(True)), KEY, "left")
    end = F.when(F.col("_changed") & F.col("end_date").isNull(), _at(at)).otherwise(F.col("end_date"))
    return out.select(KEY, *ZONE_TRACKED, "effective_date", end.alias("end_date"))


def scd2_new_versions(dim: DataFrame, snap: DataFrame, at, null_safe: bool = False) -> DataFrame:
    """One new open version per changed key, from the snapshot's values."""
    changed = scd2_changed_keys(dim, snap, null_safe)
    return scd2_initial(snap.join(changed, KEY, "left_semi"), at)


def scd2_new_keys(dim: DataFrame, snap: DataFrame, at) -> DataFrame:
    """One open version per snapshot key found nowhere in the history."""
    known = dim.select(KEY).distinct()
    return scd2_initial(snap.join(known, KEY, "left_anti"), at)


def scd2_apply(dim: DataFrame, snap: DataFrame, at, null_safe: bool = False) -> DataFrame:
    """The whole next history after applying one conformed snapshot at ``at``."""
    changed = scd2_changed_keys(dim, snap, null_safe)
    return (_expire(dim, changed, at)
            .unionByName(scd2_initial(snap.join(changed, KEY, "left_semi"), at))
            .unionByName(scd2_new_keys(dim, snap, at))
            .select(*ZONE_NAMES))


# --------------------------------------------------------------------------- full history

def snapshot_instant(col: str = "snapshot_date") -> Column:
    """A snapshot's date at 00:00 UTC as an instant, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(F.col(col)).cast("bigint") * 86400)


def versions_of(sightings: DataFrame) -> DataFrame:
    """Zone versions from dated values: each row says what a key's values were at ``effective_date``.

    A version starts where a key first appears or where its values differ from
    the key's previous appearance, and ends where the key's next version
    starts.  The order in which the rows became known plays no part.
    """
    w = Window.partitionBy(KEY).orderBy("effective_date")
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in ZONE_TRACKED])
    starts = sightings.withColumn("_start", (F.row_number().over(w) == 1) | differs).filter("_start")
    return starts.select(KEY, *ZONE_TRACKED, "effective_date", F.lead("effective_date").over(w).alias("end_date"))


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that two histories do not share, told apart by key and start.

    ``change`` is ``added``, ``removed`` or ``redated`` (the end differs);
    ``end_before`` and ``end_after`` are NULL for an open or absent version.
    """
    old, new = (df.select(*[F.col(c).alias(f"{side}_{c}") for c in (KEY, *ZONE_TRACKED, "effective_date", "end_date")])
                for side, df in (("old", before), ("new", after)))
    same = [F.col(f"old_{c}") == F.col(f"new_{c}") for c in (KEY, "effective_date")]
    change = (F.when(F.col(f"old_{KEY}").isNull(), "added").when(F.col(f"new_{KEY}").isNull(), "removed")
              .when(~F.col("old_end_date").eqNullSafe(F.col("new_end_date")), "redated"))

    def value(column: str) -> Column:
        return F.when(F.col(f"new_{KEY}").isNull(), F.col(f"old_{column}")).otherwise(F.col(f"new_{column}")).alias(column)

    return old.join(new, same[0] & same[1], "full").withColumn("change", change).filter("change is not null").select(
        value(KEY), value("effective_date"), "change", *map(value, ZONE_TRACKED),
        F.col("old_end_date").alias("end_before"), F.col("new_end_date").alias("end_after"))


def zone_history(snapshots: DataFrame, null_safe: bool = True, checkpoint_every: int = 1) -> DataFrame:
    """Apply every valid snapshot in date order, each at its date 00:00 UTC.

    Invalid snapshots are dropped whole.  With ``null_safe`` the whole
    history is one window pass per key (:func:`versions_of`).  Keys absent
    from a snapshot have no row there, so they stay open.

    Without ``null_safe`` a change is judged against the open version, which
    may be older than the key's previous appearance, so the snapshots are
    applied one after another with :func:`scd2_apply`.  Only the list of
    snapshot dates reaches the driver; every step is a join on the key, and
    the lineage is cut every ``checkpoint_every`` steps (a step reads the
    previous history three times, so uncut plans grow quickly).
    """
    valid = valid_snapshots(snapshots)
    rows = conform_zones(valid).withColumn("_t", snapshot_instant())
    if null_safe:
        return versions_of(rows.withColumnRenamed("_t", "effective_date"))
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    dates = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    history = None
    for step, day in enumerate(dates, start=1):
        snap = rows.filter(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date", "_t")
        at = dt.datetime(day.year, day.month, day.day)
        history = scd2_initial(snap, at) if history is None else scd2_apply(history, snap, at, null_safe)
        if step % checkpoint_every == 0:
            history = history.checkpoint()
    if history is None:
        return rows.sparkSession.createDataFrame(
            [], "location_id int, borough string, zone string, service_zone string, "
                "effective_date timestamp, end_date timestamp")
    return history


def zones_as_of(history: DataFrame, t: str | dt.datetime) -> DataFrame:
    """Versions valid at instant ``t`` (``effective_date <= t < end_date``)."""
    at = instant(t)
    return history.filter((F.col("effective_date") <= at)
                          & (F.col("end_date").isNull() | (F.col("end_date") > at)))


def zone_change_log(history: DataFrame) -> DataFrame:
    """Every recorded change: a closed version joined to the version opened at its end."""
    old = history.filter(F.col("end_date").isNotNull()).alias("o")
    new = history.alias("n")
    cond = (F.col(f"o.{KEY}") == F.col(f"n.{KEY}")) & (F.col("o.end_date") == F.col("n.effective_date"))
    return old.join(new, cond, "inner").select(
        F.col(f"o.{KEY}").alias(KEY), F.col("o.end_date").alias("changed_at"),
        F.col("o.borough").alias("old_borough"), F.col("n.borough").alias("new_borough"),
        F.col("o.zone").alias("old_zone"), F.col("n.zone").alias("new_zone"),
        F.col("o.service_zone").alias("old_service_zone"), F.col("n.service_zone").alias("new_service_zone"),
    )
