"""Naming trip locations from the zone dimension.

The zone dimension is small (one row per zone version), so the lookups are
broadcast hash joins and the trip side never shuffles.  The broadcast is
guarded: the lookup is counted first and only broadcast under a row limit;
above it the joins fall back to a shuffle join, where adaptive execution
splits skewed keys (a few zones hold a large share of all pickups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.time import year_month
from farebox.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from farebox.operators.scd2 import scd2_changed_keys
from farebox.schema import ENRICHED_NAMES

def open_versions(zones: DataFrame) -> DataFrame:
    """Current zone versions: rows whose ``end_date`` is NULL."""
    return zones.filter(F.col("end_date").isNull())


def _prefixed(lookup: DataFrame, side: str) -> DataFrame:
    return lookup.select(
        F.col("location_id").alias(f"{side}_location_id"),
        F.col("zone").alias(f"{side}_zone"),
        F.col("borough").alias(f"{side}_borough"),
    )


def join_pickup_zone(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join ``pu_location_id`` to the lookup, adding ``pu_zone`` and ``pu_borough``."""
    return trips.join(_prefixed(lookup, "pu"), "pu_location_id", "left")


def join_dropoff_zone(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join ``do_location_id`` to the lookup, adding ``do_zone`` and ``do_borough``."""
    return trips.join(_prefixed(lookup, "do"), "do_location_id", "left")


def enrich_trips(trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join pickup and dropoff ids to every zone row given, then drop the ids.

    Unknown or NULL ids keep the trip with NULL names.  Given several
    versions of a zone, a trip matches each of them (m pickup versions and
    n dropoff versions give m x n rows); pass :func:`open_versions` for one
    row per trip.  Both joins use one (size-checked, broadcast) lookup.
    """
    lookup = bounded_broadcast(zones.select("location_id", "zone", "borough"), max_broadcast_rows)
    out = join_dropoff_zone(join_pickup_zone(trips, lookup), lookup)
    return out.select(*ENRICHED_NAMES)


def enrich_trips_as_of(trips: DataFrame, zones: DataFrame, at_col: str = "tpep_pickup_datetime",
                       max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Name each trip's zones by the version valid at its pickup time.

    A version is valid on ``[effective_date, end_date)``; the pickup
    wall-clock time is read as a UTC instant.  Versions of one key never
    overlap, so each trip keeps exactly one row.  The join is an equi-join
    on the location id with the validity interval as a residual condition,
    against the broadcast dimension.
    """
    versions = zones.select(
        "location_id", "zone", "borough",
        F.unix_micros("effective_date").alias("valid_from"),
        F.unix_micros("end_date").alias("valid_to"),
    )
    versions = bounded_broadcast(versions, max_broadcast_rows)
    at_micros = F.unix_micros(F.from_utc_timestamp(F.col(at_col).cast("timestamp"), F.current_timezone()))
    trips = trips.withColumn("_at_micros", at_micros)
    out = trips
    for side in ("pu", "do"):
        v = versions.select(
            F.col("location_id").alias(f"_{side}_id"), F.col("zone").alias(f"{side}_zone"),
            F.col("borough").alias(f"{side}_borough"), F.col("valid_from").alias(f"_{side}_from"),
            F.col("valid_to").alias(f"_{side}_to"),
        )
        cond = ((out[f"{side}_location_id"] == v[f"_{side}_id"])
                & (v[f"_{side}_from"] <= out["_at_micros"])
                & (v[f"_{side}_to"].isNull() | (v[f"_{side}_to"] > out["_at_micros"])))
        out = out.join(v, cond, "left")
    return out.select(*ENRICHED_NAMES)


# Largest instant, standing in for an open (unbounded) version end.
_OPEN_END = 2**62


def version_gaps(zones: DataFrame) -> DataFrame:
    """Spans of time in which a known zone key has no valid version.

    Per key, ordered by ``effective_date``: the span before its first
    version (``before_first_version``), any span between the end of all
    earlier versions and the start of the next (``between_versions``), and
    the span after its last version closes (``after_last_version``).  A
    NULL bound is unbounded.  One window pass over the dimension, whose size
    is bounded by zones times snapshots.
    """
    w = Window.partitionBy("location_id").orderBy("_from")
    v = zones.select(
        "location_id",
        F.unix_micros("effective_date").alias("_from"),
        F.coalesce(F.unix_micros("end_date"), F.lit(_OPEN_END)).alias("_to"),
    )
    v = (v.withColumn("_first", F.row_number().over(w) == 1)
         .withColumn("_covered", F.max("_to").over(w.rowsBetween(Window.unboundedPreceding, -1)))
         .withColumn("_last_end", F.max("_to").over(Window.partitionBy("location_id"))))
    def gap(kind, start, end):
        return F.struct(F.lit(kind).alias("gap_kind"), start.alias("_start"), end.alias("_end"))

    none = F.lit(None).cast("long")
    gaps = F.array(
        F.when(F.col("_first"), gap("before_first_version", none, F.col("_from"))),
        F.when(~F.col("_first") & (F.col("_covered") < F.col("_from")),
               gap("between_versions", F.col("_covered"), F.col("_from"))),
        F.when(F.col("_first") & (F.col("_last_end") < F.lit(_OPEN_END)),
               gap("after_last_version", F.col("_last_end"), none)),
    )
    return (v.select("location_id", F.explode(F.filter(gaps, lambda g: g.isNotNull())).alias("g"))
            .select("location_id", "g.gap_kind", "g._start", "g._end"))


def zone_version_gaps(trips: DataFrame, zones: DataFrame, at_col: str = "tpep_pickup_datetime",
                      max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per zone id and gap: trip references that no zone version covers.

    Every non-NULL pickup and dropoff id of a trip is a reference at the
    trip's pickup instant.  A reference to an id the dimension never held
    falls in an ``unknown_key`` gap (unbounded both ways); one to a known id
    falls in at most one of its :func:`version_gaps`.  Returns the gap
    bounds, pickup and dropoff references inside it, and the first and last
    pickup time seen there.

    Both lookups (known ids, gaps) are broadcast behind a row count, so the
    trips are read once and never shuffled before a partial aggregation
    keyed by (id, gap): a zone holding a third of all trips costs one
    partial row per task.
    """
    ids = ("PULocationID", "DOLocationID") if "PULocationID" in trips.columns else ("pu_location_id", "do_location_id")
    at_micros = F.unix_micros(F.from_utc_timestamp(F.col(at_col).cast("timestamp"), F.current_timezone()))
    refs = trips.select(
        at_micros.alias("_at"), F.col(at_col).alias("_pickup_at"),
        F.explode(F.array(
            F.struct(F.col(ids[0]).cast("int").alias("location_id"), F.lit(True).alias("_is_pickup")),
            F.struct(F.col(ids[1]).cast("int").alias("location_id"), F.lit(False).alias("_is_pickup")),
        )).alias("r"),
    ).select("_at", "_pickup_at", "r.location_id", "r._is_pickup").filter(F.col("location_id").isNotNull())
    known = bounded_broadcast(zones.select("location_id").distinct()
                              .withColumn("_known", F.lit(True)), max_broadcast_rows)
    gaps = bounded_broadcast(version_gaps(zones).withColumnRenamed("location_id", "_gap_id"), max_broadcast_rows)
    joined = (refs.join(known, "location_id", "left")
              .join(gaps, (F.col("location_id") == F.col("_gap_id"))
                    & (F.col("_start").isNull() | (F.col("_start") <= F.col("_at")))
                    & (F.col("_end").isNull() | (F.col("_at") < F.col("_end"))), "left")
              .filter(F.col("_known").isNull() | F.col("_gap_id").isNotNull())
              .withColumn("gap_kind", F.coalesce("gap_kind", F.lit("unknown_key"))))
    out = (joined.groupBy("location_id", "gap_kind", "_start", "_end")
           .agg(F.count(F.when(F.col("_is_pickup"), 1)).alias("pickup_refs"),
                F.count(F.when(~F.col("_is_pickup"), 1)).alias("dropoff_refs"),
                F.min("_pickup_at").alias("first_pickup_at"),
                F.max("_pickup_at").alias("last_pickup_at")))
    return out.select(
        "location_id", "gap_kind",
        F.timestamp_micros("_start").alias("gap_start"), F.timestamp_micros("_end").alias("gap_end"),
        "pickup_refs", "dropoff_refs", "first_pickup_at", "last_pickup_at",
    )


def zone_refresh_impact(trips: DataFrame, zones: DataFrame, snapshot: DataFrame, null_safe: bool = True,
                        at_col: str = "tpep_pickup_datetime",
                        max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per zone id a conformed snapshot would change or add: trips per pickup month naming it.

    ``changed`` keys have an open version whose zone or borough name differs
    from the snapshot's (enriched trips carry nothing else of a zone); ``new``
    keys appear nowhere in the history, so trips naming them have no zone
    names until the refresh.  Counts pickup and dropoff references per month,
    and the trips behind them, each once even if both ends lie in the zone.  The affected keys (bounded by the snapshot) are broadcast
    behind a row count; the trips are read once and combined map-side.
    """
    no_service = {"service_zone": F.lit(None).cast("string")}
    changed = scd2_changed_keys(zones.withColumns(no_service), snapshot.withColumns(no_service),
                                null_safe).withColumn("change_kind", F.lit("changed"))
    new = (snapshot.select("location_id").distinct()
           .join(zones.select("location_id").distinct(), "location_id", "left_anti")
           .withColumn("change_kind", F.lit("new")))
    keys = bounded_broadcast(changed.unionByName(new), max_broadcast_rows)
    ids = ("PULocationID", "DOLocationID") if "PULocationID" in trips.columns else ("pu_location_id", "do_location_id")
    refs = trips.select(
        year_month(at_col).alias("year_month"),
        F.explode(F.array(
            F.struct(F.col(ids[0]).cast("int").alias("location_id"), F.lit(True).alias("_is_pickup"), F.lit(True).alias("_counts")),
            F.struct(F.col(ids[1]).cast("int").alias("location_id"), F.lit(False).alias("_is_pickup"),
                     (~F.col(ids[0]).eqNullSafe(F.col(ids[1]))).alias("_counts")),
        )).alias("r"),
    ).select("year_month", "r.location_id", "r._is_pickup", "r._counts")
    return (refs.join(keys, "location_id")
            .groupBy("location_id", "change_kind", "year_month")
            .agg(F.count(F.when(F.col("_is_pickup"), 1)).alias("pickup_refs"),
                 F.count(F.when(~F.col("_is_pickup"), 1)).alias("dropoff_refs"),
                 F.count(F.when(F.col("_counts"), 1)).alias("trips")))
